-- Each location's hours with its demand exactly one hour, day and week earlier.
-- uses: location_hourly_rentals
SELECT
    n.location_id,
    n.datetime,
    n.total_count,
    h.total_count AS lag_1h,
    d.total_count AS lag_24h,
    w.total_count AS lag_168h
FROM location_hourly_rentals AS n
LEFT JOIN location_hourly_rentals AS h ON h.location_id = n.location_id AND h.datetime = n.datetime - INTERVAL 1 HOUR
LEFT JOIN location_hourly_rentals AS d ON d.location_id = n.location_id AND d.datetime = n.datetime - INTERVAL 24 HOUR
LEFT JOIN location_hourly_rentals AS w ON w.location_id = n.location_id AND w.datetime = n.datetime - INTERVAL 168 HOUR
