-- Position, type and missing values of every raw column.
-- uses: finite_weather, finite_passengers
WITH counts AS (
    SELECT 'registered_trips' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] AS "\0" FROM registered_trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'direct_trips', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] AS "\0" FROM direct_trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'weather', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] AS "\0" FROM finite_weather) ON COLUMNS(*))
    UNION ALL
    SELECT 'holidays', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] AS "\0" FROM holidays) ON COLUMNS(*))
    UNION ALL
    SELECT 'passengers', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*))] AS "\0" FROM finite_passengers) ON COLUMNS(*))
)
SELECT
    c.table_name,
    c.column_name,
    ordinal_position AS column_no,
    CASE c.data_type
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(c.data_type)
    END AS data_type,
    value[1] AS row_count,
    value[1] - value[2] AS null_count,
    value[2] AS value_count
FROM counts
JOIN information_schema.columns AS c ON c.table_name = counts.table_name AND c.column_name = counts.name
