-- Mean demand in bands of five units of temperature, humidity and wind.
-- uses: final_dataset
SELECT reading, floor(value / 5) * 5 AS band_start, count(*) AS row_count, avg(total_count) AS mean_count
FROM final_dataset UNPIVOT (value FOR reading IN (temperature_c, humidity, windspeed_kmh))
GROUP BY 1, 2
