-- Counts, spread and quartiles of each passenger column.
-- uses: passenger_columns, passenger_values
SELECT
    column_name,
    count(value) AS value_count,
    count(row_id) - count(value) AS null_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.50) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM passenger_columns
LEFT JOIN passenger_values USING (column_name)
GROUP BY column_name
