-- The prepared dataset's rows against the hours that it spans.
-- uses: final_dataset
SELECT
    min(datetime) AS first_hour,
    max(datetime) AS last_hour,
    date_diff('hour', first_hour, last_hour) + 1 AS expected_hours,
    count(*) AS row_count,
    expected_hours - row_count AS gap
FROM final_dataset
