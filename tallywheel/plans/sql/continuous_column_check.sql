-- Negative and distinct ages, family sizes and fares.
-- uses: passenger_values
SELECT
    column_name,
    count(*) FILTER (value < 0) AS negative_rows,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT floor(value)) AS distinct_floored,
    CASE WHEN column_name = 'family_size' THEN (
        SELECT coalesce(list_sort(list(DISTINCT family_size)), []) FROM passengers WHERE family_size IS NOT NULL
    ) END AS values_seen
FROM (SELECT unnest(['age', 'family_size', 'fare']) AS column_name)
LEFT JOIN passenger_values USING (column_name)
GROUP BY column_name
