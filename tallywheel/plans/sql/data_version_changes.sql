-- The hourly counts that differ from those of the version before.
-- uses: hourly_rentals, hourly_rentals_by_version
WITH versions AS (
    SELECT data_version, lag(data_version) OVER (ORDER BY data_version) AS previous
    FROM (SELECT DISTINCT data_version FROM trip_updates)
),
earlier AS (
    SELECT v.data_version, datetime, total_count
    FROM versions AS v
    JOIN (SELECT * FROM hourly_rentals_by_version UNION ALL SELECT NULL, * FROM hourly_rentals) AS c
        ON c.data_version IS NOT DISTINCT FROM v.previous
)
SELECT data_version, datetime, coalesce(b.total_count, 0) AS count_before, coalesce(a.total_count, 0) AS count_after
FROM earlier AS b
FULL JOIN hourly_rentals_by_version AS a USING (data_version, datetime)
WHERE count_before <> count_after
