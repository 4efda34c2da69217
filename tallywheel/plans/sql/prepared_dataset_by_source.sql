-- Hourly demand per source with time of day, weather and holiday flag.
-- uses: hourly_rentals_by_source, finite_weather
SELECT
    r.*,
    hour(r.datetime)::INT AS hour,
    r.datetime::DATE AS date,
    (isodow(r.datetime) - 1)::INT AS day,
    isodow(r.datetime) >= 6 AS is_weekend,
    (hour(r.datetime) // 6)::INT AS time_of_day,
    w.* EXCLUDE (id, datetime),
    h.holiday IS NOT NULL AS is_holiday
FROM hourly_rentals_by_source AS r
LEFT JOIN finite_weather AS w ON w.datetime = r.datetime
LEFT JOIN holidays AS h ON h.holiday_date = r.datetime::DATE
