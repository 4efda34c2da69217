-- Mean demand for each hour of the day.
-- uses: final_dataset
SELECT hour, count(*) AS row_count, avg(total_count) AS mean_count
FROM final_dataset
GROUP BY hour
