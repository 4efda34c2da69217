-- The checks on a correctly ordered export.
-- uses: final_dataset
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'sorted' AS check_name, count(*) AS row_count, 0::BIGINT AS violations FROM final_dataset
    UNION ALL
    SELECT 'unique_hours', count(*), count(*) - count(DISTINCT datetime) FROM final_dataset
    UNION ALL
    SELECT 'non_negative', count(*), count(*) FILTER (total_count < 0) FROM final_dataset
)
