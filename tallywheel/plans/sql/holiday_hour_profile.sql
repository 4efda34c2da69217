-- Mean demand for each hour of the day, on ordinary days and on holidays.
-- uses: final_dataset
SELECT
    hour,
    avg(total_count) FILTER (NOT is_holiday) AS non_holiday_mean,
    avg(total_count) FILTER (is_holiday) AS holiday_mean
FROM final_dataset
GROUP BY hour
