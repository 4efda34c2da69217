-- The trips after all updates.
-- uses: all_trips
WITH winners AS (
    SELECT trip_source, trip_id, datetime, user_id, location_id, data_version
    FROM trip_updates
    WHERE trip_source IN ('registered', 'direct')
    QUALIFY row_number() OVER (PARTITION BY trip_source, trip_id ORDER BY data_version DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT t.*, NULL
FROM all_trips AS t
ANTI JOIN winners AS w ON w.trip_source = t.trip_source AND w.trip_id = t.id
