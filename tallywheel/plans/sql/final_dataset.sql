-- Hourly demand with calendar columns, weather and holiday flag.
-- uses: rentals_with_weather
SELECT r.*, h.holiday IS NOT NULL AS is_holiday
FROM rentals_with_weather AS r
LEFT JOIN holidays AS h ON h.holiday_date = r.datetime::DATE
