-- Each location's hours with the calendar, weather and holiday flag that the city has in that hour.
-- uses: location_hourly_rentals, final_dataset
SELECT l.location_id, f.* REPLACE (l.total_count AS total_count)
FROM location_hourly_rentals AS l
JOIN final_dataset AS f ON f.datetime = l.datetime
