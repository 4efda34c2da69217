-- Steps backwards in time from one id to the next.
-- uses: all_trips
WITH steps AS (
    SELECT table_name, id, datetime < lag(datetime) OVER (PARTITION BY table_name ORDER BY id) AS descends
    FROM (
        SELECT trip_source || '_trips' AS table_name, id, datetime FROM all_trips
        UNION
        SELECT 'weather', id, datetime FROM weather
    )
    WHERE datetime IS NOT NULL
)
SELECT table_name, count(id) AS checked_rows, count(*) FILTER (descends) AS descents, descents = 0 AS is_sorted
FROM (VALUES ('registered_trips'), ('direct_trips'), ('weather')) AS checked (table_name)
LEFT JOIN steps USING (table_name)
GROUP BY table_name
