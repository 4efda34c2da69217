-- The data lines of all exports, also split at every comma with missing values as null.
SELECT
    file_id,
    place,
    file_kind,
    line,
    list_transform(string_split(line, ','), lambda field: if(field IN ('', 'NA', 'NaN'), NULL, field)) AS f
FROM (
    SELECT file_id, file_kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n')[2:] AS lines FROM raw_files)
)
WHERE line <> ''
