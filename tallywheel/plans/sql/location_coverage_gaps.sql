-- Runs of hours of service in which a location had no trip.
-- uses: all_trips
WITH missing AS (
    SELECT location_id, unnest(range(TIMESTAMP '2011-01-01', TIMESTAMP '2013-01-01', INTERVAL 1 HOUR)) AS datetime
    FROM (SELECT DISTINCT location_id FROM all_trips WHERE location_id IS NOT NULL)
    EXCEPT
    SELECT location_id, date_trunc('hour', datetime) FROM all_trips
)
SELECT location_id, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS gap_hours
FROM (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY datetime)) AS run
    FROM missing
)
GROUP BY location_id, run
