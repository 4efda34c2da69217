-- Values and distinct values in every column of the large tables.
-- uses: finite_passengers
SELECT table_name, name AS column_name, value[1] AS value_count, value[2] AS distinct_values
FROM (
    SELECT 'registered_trips' AS table_name, *
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM registered_trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'direct_trips', *
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM direct_trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'passengers', *
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM finite_passengers) ON COLUMNS(*))
)
