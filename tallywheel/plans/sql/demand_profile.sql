-- Counts, spread and percentiles of each numeric column of the prepared dataset.
-- uses: demand_columns, demand_values
SELECT
    column_name,
    count(value) AS value_count,
    count(row_id) - count(value) AS null_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.10) AS p10,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.50) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.90) AS p90,
    quantile_cont(value, 0.95) AS p95,
    quantile_cont(value, 0.99) AS p99,
    max(value) AS max_value
FROM demand_columns
LEFT JOIN demand_values USING (column_name)
GROUP BY column_name
