-- Each location's hourly demand with weather and holiday flag.
-- uses: location_dataset
SELECT * EXCLUDE (hour, day_of_month, month, year, week, day_of_week, is_weekend)
FROM location_dataset
