-- Rows of the large tables that repeat another row in full.
-- uses: finite_passengers
SELECT
    table_name,
    row_count,
    row_count - kinds AS duplicate_rows,
    duplicate_rows / nullif(row_count, 0) AS duplicate_share
FROM (
    SELECT 'registered_trips' AS table_name, count(*) AS row_count, count(DISTINCT t) AS kinds FROM registered_trips t
    UNION ALL
    SELECT 'direct_trips', count(*), count(DISTINCT t) FROM direct_trips t
    UNION ALL
    SELECT 'passengers', count(*), count(DISTINCT t) FROM finite_passengers t
)
