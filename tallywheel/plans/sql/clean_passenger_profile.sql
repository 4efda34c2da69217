-- Counts, spread and quartiles of each column of the cleaned passengers.
-- uses: clean_passengers
SELECT
    column_name,
    count(value) AS value_count,
    count(is_row) - count(value) AS null_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.50) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (SELECT unnest(['sex', 'age', 'first_class', 'second_class', 'survived', 'family_size_lt4']) AS column_name)
LEFT JOIN (
    FROM (SELECT true AS is_row, COLUMNS(*)::DOUBLE FROM clean_passengers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
) USING (column_name)
GROUP BY column_name
