-- Mean hourly demand for each month.
-- uses: final_dataset
SELECT make_date(year, month, 1) AS month_start, count(*) AS row_count, avg(total_count) AS mean_count
FROM final_dataset
GROUP BY 1
