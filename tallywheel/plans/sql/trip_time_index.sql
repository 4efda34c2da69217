-- Each dated trip's position in time order.
-- uses: all_trips
SELECT row_number() OVER (ORDER BY datetime, trip_source, id) AS row_no, trip_source, id, datetime
FROM all_trips
WHERE datetime IS NOT NULL
