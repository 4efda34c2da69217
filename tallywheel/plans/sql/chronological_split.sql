-- Size and time range of each side of the split.
-- uses: split_features
SELECT split, count(*) AS row_count, min(datetime) AS first_hour, max(datetime) AS last_hour
FROM split_features
GROUP BY split
