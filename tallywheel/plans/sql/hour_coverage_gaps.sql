-- Runs of consecutive missing hours.
-- uses: uncovered_hours
SELECT dataset, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS gap_hours
FROM (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY dataset ORDER BY datetime)) AS run
    FROM uncovered_hours
)
GROUP BY dataset, run
