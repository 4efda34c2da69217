-- The codes in each flag column, and the rows that hold anything but 0 or 1.
-- uses: passenger_values
SELECT
    column_name,
    coalesce(list_sort(list(DISTINCT value::INT) FILTER (value IS NOT NULL)), []) AS values_seen,
    count(row_id) - count(*) FILTER (value IN (0, 1)) AS invalid_rows,
    invalid_rows = 0 AS passed
FROM (SELECT unnest(['sex', 'survived', 'first_class', 'second_class', 'third_class']) AS column_name)
LEFT JOIN passenger_values USING (column_name)
GROUP BY column_name
