-- The good lines of the weather exports, each with its place in its file.
-- uses: export_lines
SELECT
    file_id,
    place,
    try_cast(f[1] AS BIGINT) AS id,
    try_cast(f[2] AS TIMESTAMP) AS datetime,
    f[3] AS conditions,
    try_cast(f[4] AS DOUBLE) AS temperature_c,
    try_cast(f[5] AS DOUBLE) AS perceived_temperature_c,
    try_cast(f[6] AS DOUBLE) AS humidity,
    try_cast(f[7] AS DOUBLE) AS windspeed_kmh
FROM export_lines
WHERE file_kind = 'weather'
    AND len(f) = 7
    AND (f[1] IS NULL OR (regexp_full_match(f[1], '-?[0-9]+') AND id IS NOT NULL))
    AND f[2] IS NOT DISTINCT FROM strftime(datetime, '%Y-%m-%d %H:%M:%S')
    AND list_bool_and(list_transform(f[4:7], lambda n: n IS NULL OR regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?')))
