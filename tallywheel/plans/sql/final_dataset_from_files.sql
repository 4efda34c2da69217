-- Hourly demand with calendar, weather and holiday flag, from the good lines of the exports.
-- uses: read_trip_files, placed_weather_lines, read_holiday_files
SELECT
    datetime,
    total_count,
    hour(datetime)::INT AS hour,
    day(datetime)::INT AS day_of_month,
    month(datetime)::INT AS month,
    year(datetime)::INT AS year,
    week(datetime)::INT AS week,
    (isodow(datetime) - 1)::INT AS day_of_week,
    isodow(datetime) >= 6 AS is_weekend,
    conditions,
    if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c,
    if(isfinite(perceived_temperature_c), perceived_temperature_c, NULL) AS perceived_temperature_c,
    if(isfinite(humidity), humidity, NULL) AS humidity,
    if(isfinite(windspeed_kmh), windspeed_kmh, NULL) AS windspeed_kmh,
    EXISTS (FROM read_holiday_files WHERE holiday_date = datetime::DATE AND holiday IS NOT NULL) AS is_holiday
FROM (
    SELECT date_trunc('hour', datetime) AS datetime, count(*) AS total_count
    FROM read_trip_files WHERE datetime IS NOT NULL GROUP BY 1
)
LEFT JOIN placed_weather_lines USING (datetime)
QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY file_id DESC, place DESC) = 1
