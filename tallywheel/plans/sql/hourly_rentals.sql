-- Trips per clock hour.
-- uses: all_trips
SELECT date_trunc('hour', datetime) AS datetime, count(*) AS total_count
FROM all_trips
WHERE datetime IS NOT NULL
GROUP BY 1
