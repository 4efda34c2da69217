-- Hourly demand with calendar columns and weather.
-- uses: rentals_with_time_features, finite_weather
SELECT r.*, w.* EXCLUDE (id, datetime)
FROM rentals_with_time_features AS r
LEFT JOIN finite_weather AS w ON w.datetime = r.datetime
