-- The model's inputs for each valid request.
-- uses: request_validation
SELECT
    request_id,
    hour(target_time)::INT AS hour,
    (isodow(target_time) - 1)::INT AS day_of_week,
    (day_of_week >= 5)::INT AS is_weekend,
    coalesce(is_holiday, false)::INT AS is_holiday,
    sin(2 * pi() * hour / 24) AS hour_sin,
    cos(2 * pi() * hour / 24) AS hour_cos,
    if(is_weekend = 1, hour BETWEEN 12 AND 16, hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19)::INT AS is_peak_hour,
    lag_1h,
    lag_168h,
    if(conditions IN ('light_rain', 'heavy_rain'), 'rain', conditions) AS conditions
FROM prediction_requests
ANTI JOIN request_validation USING (request_id)
