-- Null, distinct and repeated keys of each raw source.
WITH keys AS (
    SELECT 'registered_trips' AS table_name, id IS NULL AS is_null, count(*) AS n FROM registered_trips GROUP BY id
    UNION ALL
    SELECT 'direct_trips', id IS NULL, count(*) FROM direct_trips GROUP BY id
    UNION ALL
    SELECT 'weather', datetime IS NULL, count(*) FROM weather GROUP BY datetime
    UNION ALL
    SELECT 'holidays', holiday_date IS NULL, count(*) FROM holidays GROUP BY holiday_date
)
SELECT
    table_name,
    key_column,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (is_null), 0)::BIGINT AS null_keys,
    count(*) FILTER (NOT is_null) AS distinct_keys,
    count(*) FILTER (NOT is_null AND n > 1) AS repeated_keys,
    row_count - null_keys - distinct_keys AS surplus_rows
FROM (
    VALUES ('registered_trips', 'id'), ('direct_trips', 'id'), ('weather', 'datetime'), ('holidays', 'holiday_date')
) AS audited (table_name, key_column)
LEFT JOIN keys USING (table_name)
GROUP BY table_name, key_column
