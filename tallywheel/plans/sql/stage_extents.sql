-- Rows, trips and time range of each table of a release, and of the rows that its model is trained on.
-- uses: hourly_rentals, final_dataset, split_features
WITH staged AS (
    SELECT unnest(['hourly_rentals', 'rentals_with_time_features']) AS stage, datetime, total_count FROM hourly_rentals
    UNION ALL
    SELECT 'rentals_with_weather', datetime, total_count FROM hourly_rentals LEFT JOIN weather USING (datetime)
    UNION ALL
    SELECT 'final_dataset', datetime, total_count FROM final_dataset
    UNION ALL
    SELECT 'engineered_features', datetime, total_count FROM split_features
    UNION ALL
    SELECT 'trained_model', datetime, total_count FROM split_features WHERE split = 'train'
)
SELECT
    stage,
    count(datetime) AS row_count,
    coalesce(sum(total_count), 0)::BIGINT AS trip_total,
    min(datetime) AS first_hour,
    max(datetime) AS last_hour
FROM (
    SELECT unnest([
        'hourly_rentals', 'rentals_with_time_features', 'rentals_with_weather', 'final_dataset',
        'engineered_features', 'trained_model'
    ]) AS stage
)
LEFT JOIN staged USING (stage)
GROUP BY stage
