-- The time of every row of the two datasets whose coverage is audited.
-- uses: final_dataset
SELECT 'weather' AS dataset, datetime FROM weather
UNION ALL
SELECT 'final_dataset', datetime FROM final_dataset
