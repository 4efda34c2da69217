-- Trips that repeat an earlier trip under a new id.
-- uses: all_trips
SELECT trip_source, id, row_number() OVER alike AS occurrence, first_value(id) OVER alike AS first_id
FROM (SELECT DISTINCT * FROM all_trips)
WINDOW alike AS (PARTITION BY trip_source, datetime, user_id, location_id ORDER BY id)
QUALIFY occurrence > 1
