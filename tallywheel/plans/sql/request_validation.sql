-- Every reason why a request cannot be answered.
WITH reasons AS (
    SELECT DISTINCT
        request_id,
        CASE WHEN r.target_time IS NULL THEN 'missing' END AS target_time,
        CASE
            WHEN r.conditions IS NULL THEN 'missing'
            WHEN r.conditions NOT IN ('clear', 'clouds', 'light_rain', 'heavy_rain') THEN 'unknown_condition'
        END AS conditions,
        CASE
            WHEN r.lag_1h IS NULL THEN 'missing'
            WHEN NOT isfinite(r.lag_1h) THEN 'not_finite'
            WHEN r.lag_1h < 0 THEN 'negative'
        END AS lag_1h,
        CASE
            WHEN r.lag_168h IS NULL THEN 'missing'
            WHEN NOT isfinite(r.lag_168h) THEN 'not_finite'
            WHEN r.lag_168h < 0 THEN 'negative'
        END AS lag_168h
    FROM prediction_requests AS r
)
SELECT * FROM reasons UNPIVOT (reason FOR field_name IN (target_time, conditions, lag_1h, lag_168h))
