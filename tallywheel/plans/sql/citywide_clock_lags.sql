-- Each hour with the demand exactly one hour, day and week earlier.
-- uses: hourly_rentals
SELECT now.*, h.total_count AS lag_1h, d.total_count AS lag_24h, w.total_count AS lag_168h
FROM hourly_rentals AS now
LEFT JOIN hourly_rentals AS h ON h.datetime = now.datetime - INTERVAL 1 HOUR
LEFT JOIN hourly_rentals AS d ON d.datetime = now.datetime - INTERVAL 24 HOUR
LEFT JOIN hourly_rentals AS w ON w.datetime = now.datetime - INTERVAL 168 HOUR
