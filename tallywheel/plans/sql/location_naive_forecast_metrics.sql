-- The errors of each positional lag taken as a forecast.
-- uses: location_earlier_rows
SELECT
    location_id,
    lag_size,
    count(*) AS row_count,
    sqrt(avg((total_count - earlier_count) ** 2)) AS rmse,
    avg(abs(total_count - earlier_count)) AS mae,
    if(count(DISTINCT total_count) > 1, 1 - avg((total_count - earlier_count) ** 2) / var_pop(total_count), NULL) AS r2
FROM location_earlier_rows
WHERE earlier_count IS NOT NULL
GROUP BY 1, 2
