-- The per-source dataset with the types that it has after passing through CSV.
-- uses: prepared_dataset_by_source
SELECT * REPLACE (
    hour::BIGINT AS hour,
    date::TIMESTAMP AS date,
    day::BIGINT AS day,
    time_of_day::BIGINT AS time_of_day,
    nullif(conditions, '') AS conditions
)
FROM prepared_dataset_by_source
