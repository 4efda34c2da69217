-- Good lines of the trip exports per hour, and the number of files they came from.
-- uses: read_trip_files
SELECT date_trunc('hour', datetime) AS datetime, count(*) AS total_count, count(DISTINCT file_id) AS file_count
FROM read_trip_files
WHERE datetime IS NOT NULL
GROUP BY 1
