-- The training table: features and positional lags, without incomplete rows.
-- uses: final_dataset
WITH lagged AS (
    SELECT
        row_number() OVER in_time AS position,
        * REPLACE (
            is_weekend::INT AS is_weekend,
            if(conditions IN ('light_rain', 'heavy_rain'), 'rain', conditions) AS conditions,
            is_holiday::INT AS is_holiday
        ),
        sin(2 * pi() * hour / 24) AS hour_sin,
        cos(2 * pi() * hour / 24) AS hour_cos,
        if(f.is_weekend, hour BETWEEN 12 AND 16, hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19)::INT AS is_peak_hour,
        lag(total_count, 1) OVER in_time AS lag_1h,
        lag(total_count, 24) OVER in_time AS lag_24h,
        lag(total_count, 168) OVER in_time AS lag_168h
    FROM final_dataset AS f
    WINDOW in_time AS (
        ORDER BY datetime, f.conditions NULLS FIRST, temperature_c NULLS FIRST, perceived_temperature_c NULLS FIRST,
            humidity NULLS FIRST, windspeed_kmh NULLS FIRST, f.is_holiday
    )
)
SELECT row_number() OVER (ORDER BY position) AS row_no, * EXCLUDE (position)
FROM lagged
WHERE COLUMNS(*) IS NOT NULL
