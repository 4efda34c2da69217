-- The good lines of the trip exports.
-- uses: export_lines
SELECT
    file_id,
    try_cast(f[1] AS BIGINT) AS id,
    try_cast(f[2] AS TIMESTAMP) AS datetime,
    try_cast(f[3] AS BIGINT) AS user_id,
    try_cast(f[4] AS BIGINT) AS location_id
FROM export_lines
WHERE file_kind = 'trips'
    AND len(f) = 4
    AND f[2] IS NOT DISTINCT FROM strftime(datetime, '%Y-%m-%d %H:%M:%S')
    AND list_bool_and(list_transform(
        [f[1], f[3], f[4]],
        lambda n: n IS NULL OR (regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL)
    ))
