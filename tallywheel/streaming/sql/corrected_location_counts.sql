-- Trips per location and hour after all updates.
-- uses: merge_trip_updates
SELECT location_id, date_trunc('hour', datetime) AS datetime, count(*) AS total_count
FROM merge_trip_updates
WHERE location_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1, 2
