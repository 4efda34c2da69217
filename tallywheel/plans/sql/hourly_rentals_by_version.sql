-- Trips per hour as of each data version, each counted from scratch.
-- uses: all_trips
WITH versions AS (SELECT DISTINCT data_version FROM trip_updates),
winners AS (
    SELECT v.data_version, trip_source, trip_id, datetime
    FROM versions AS v
    JOIN trip_updates AS u ON u.data_version <= v.data_version
    WHERE trip_source IN ('registered', 'direct')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY v.data_version, trip_source, trip_id ORDER BY u.data_version DESC, update_id DESC
    )
),
originals AS (
    SELECT unnest((SELECT list(data_version) FROM versions)) AS data_version, trip_source, id AS trip_id, datetime
    FROM all_trips
),
trips AS (
    SELECT * FROM winners
    UNION ALL
    SELECT * FROM originals ANTI JOIN winners USING (data_version, trip_source, trip_id)
)
SELECT data_version, date_trunc('hour', datetime) AS datetime, count(*) AS total_count
FROM trips
WHERE datetime IS NOT NULL
GROUP BY 1, 2
