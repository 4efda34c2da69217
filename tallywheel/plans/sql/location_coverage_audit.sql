-- How completely each location's trips cover the hours of service.
-- uses: all_trips
SELECT
    location_id,
    count(*) - count(hour) AS out_of_range,
    count(DISTINCT hour) AS present_hours,
    17544 - present_hours AS missing_hours,
    min(hour) AS first_hour,
    max(hour) AS last_hour,
    date_diff('hour', first_hour, last_hour) + 1 - present_hours AS inner_missing_hours
FROM (
    SELECT location_id, if(year(datetime) IN (2011, 2012), date_trunc('hour', datetime), NULL) AS hour
    FROM all_trips
    WHERE location_id IS NOT NULL
)
GROUP BY location_id
