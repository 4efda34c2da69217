-- Trips per clock hour, for each source and in all.
-- uses: all_trips
SELECT
    date_trunc('hour', datetime) AS datetime,
    count(*) FILTER (trip_source = 'registered') AS registered_count,
    count(*) FILTER (trip_source = 'direct') AS direct_count,
    count(*) AS total_count
FROM all_trips
WHERE datetime IS NOT NULL
GROUP BY 1
