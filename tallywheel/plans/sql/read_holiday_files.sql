-- The good lines of the holiday exports, whose fields may be quoted.
-- uses: export_lines
WITH cut AS (
    SELECT file_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM export_lines
    WHERE file_kind = 'holidays'
),
unquoted AS (
    SELECT file_id, list_transform(fields, lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x)) AS fields
    FROM cut
    WHERE len(fields) = 3 AND array_to_string(fields, ',') = line
)
SELECT file_id, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS DATE) AS holiday_date, f[3] AS holiday
FROM (SELECT file_id, list_transform(fields, lambda x: if(x IN ('', 'NA', 'NaN'), NULL, x)) AS f FROM unquoted)
WHERE (f[1] IS NULL OR (regexp_full_match(f[1], '-?[0-9]+') AND id IS NOT NULL))
    AND f[2] IS NOT DISTINCT FROM strftime(holiday_date, '%Y-%m-%d')
