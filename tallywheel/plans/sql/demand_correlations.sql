-- Pearson's correlation of each pair of numeric columns, on the rows that have both.
-- uses: demand_columns, demand_values
WITH found AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        count(*) AS n,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM demand_values AS a
    JOIN demand_values AS b USING (row_id)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY 1, 2
)
SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
FROM (
    SELECT column_name AS column_a, unnest((SELECT list(column_name) FROM demand_columns)) AS column_b
    FROM demand_columns
)
LEFT JOIN found USING (column_a, column_b)
