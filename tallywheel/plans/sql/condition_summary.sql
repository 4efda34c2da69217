-- Weather labels ranked by mean hourly demand.
-- uses: final_dataset
SELECT
    conditions,
    count(*) AS row_count,
    avg(total_count) AS mean_count,
    median(total_count::DOUBLE) AS median_count,
    (row_number() OVER (ORDER BY avg(total_count) DESC, conditions))::INT AS place
FROM final_dataset
WHERE conditions IS NOT NULL
GROUP BY conditions
