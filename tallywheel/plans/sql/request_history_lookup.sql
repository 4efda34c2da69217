-- Each request's true lags, and the caller's figures minus them.
-- uses: hourly_rentals
WITH history AS (
    SELECT datetime, coalesce(total_count, 0) AS total_count
    FROM (SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime FROM hourly_rentals)
    LEFT JOIN hourly_rentals USING (datetime)
)
SELECT DISTINCT
    request_id,
    target_hour,
    h.total_count AS observed_1h,
    w.total_count AS observed_168h,
    if(isfinite(lag_1h), lag_1h - h.total_count, NULL) AS error_1h,
    if(isfinite(lag_168h), lag_168h - w.total_count, NULL) AS error_168h
FROM (SELECT *, date_trunc('hour', target_time) AS target_hour FROM prediction_requests WHERE target_time IS NOT NULL)
LEFT JOIN history AS h ON h.datetime = target_hour - INTERVAL 1 HOUR
LEFT JOIN history AS w ON w.datetime = target_hour - INTERVAL 168 HOUR
