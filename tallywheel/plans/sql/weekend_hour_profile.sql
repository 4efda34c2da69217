-- Mean demand for each hour of the day, on weekdays and at weekends.
-- uses: final_dataset
SELECT
    hour,
    avg(total_count) FILTER (NOT is_weekend) AS weekday_mean,
    avg(total_count) FILTER (is_weekend) AS weekend_mean
FROM final_dataset
GROUP BY hour
