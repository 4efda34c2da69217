-- Expected, present, missing, repeated and stray hours of each audited dataset.
-- uses: service_hours, audited_times, uncovered_hours
WITH times AS (
    SELECT dataset, datetime, coalesce(year(datetime) IN (2011, 2012), false) AS in_range, count(*) AS n
    FROM audited_times
    GROUP BY ALL
)
SELECT
    d.dataset,
    (SELECT count(*) FROM service_hours) AS expected,
    count(*) FILTER (in_range) AS actual,
    any_value(absent) AS missing,
    count(*) FILTER (in_range AND n > 1) AS duplicates,
    coalesce(sum(n) FILTER (NOT in_range), 0)::BIGINT AS out_of_range,
    missing = 0 AND duplicates = 0 AS is_complete
FROM (
    SELECT dataset, (SELECT count(*) FROM uncovered_hours AS u WHERE u.dataset = named.dataset) AS absent
    FROM (VALUES ('weather'), ('final_dataset')) AS named (dataset)
) AS d
LEFT JOIN times USING (dataset)
GROUP BY d.dataset
