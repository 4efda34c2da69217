-- The good lines of the passenger exports.
-- uses: export_lines
SELECT
    file_id,
    try_cast(f[1] AS INT) AS sex,
    try_cast(f[2] AS DOUBLE) AS age,
    try_cast(f[3] AS INT) AS family_size,
    try_cast(f[4] AS DOUBLE) AS fare,
    try_cast(f[5] AS INT) AS first_class,
    try_cast(f[6] AS INT) AS second_class,
    try_cast(f[7] AS INT) AS third_class,
    try_cast(f[8] AS INT) AS survived
FROM export_lines
WHERE file_kind = 'passengers'
    AND len(f) = 8
    AND list_bool_and(list_transform([f[2], f[4]], lambda n: n IS NULL OR regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?')))
    AND list_bool_and(list_transform(
        [f[1], f[3]] || f[5:8],
        lambda n: n IS NULL OR (regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS INT) IS NOT NULL)
    ))
