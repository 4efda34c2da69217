-- Features standardised and one-hot encoded as learned from the training rows.
-- uses: split_features
WITH long AS (
    SELECT row_no, split, feature, value
    FROM split_features UNPIVOT (
        value FOR feature IN (
            hour, day_of_week, is_weekend, is_holiday, hour_sin, hour_cos, is_peak_hour, lag_1h, lag_168h
        )
    )
),
learned AS (
    SELECT feature, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM long
    WHERE split = 'train'
    GROUP BY feature
),
scaled AS (
    SELECT *
    FROM (SELECT row_no, split, feature, (value - mean) / scale AS value FROM long JOIN learned USING (feature))
    PIVOT (
        any_value(value) FOR feature IN (
            hour, day_of_week, is_weekend, is_holiday, hour_sin, hour_cos, is_peak_hour, lag_1h, lag_168h
        )
    )
),
encoded AS (
    SELECT row_no, conditions, list(DISTINCT conditions) FILTER (split = 'train') OVER () AS labels
    FROM split_features
)
SELECT scaled.*, list_transform(list_sort(labels), lambda label: (label = conditions)::INT) AS condition_flags
FROM scaled
JOIN encoded USING (row_no)
