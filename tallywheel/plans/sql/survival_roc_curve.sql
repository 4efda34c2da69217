-- True and false positive rate at every fare, highest first, after the origin.
-- uses: labelled_measures
WITH points AS (
    SELECT value AS threshold, sum(outcome) AS positives, sum(1 - outcome) AS negatives
    FROM labelled_measures
    WHERE column_name = 'fare'
    GROUP BY value
    UNION ALL
    SELECT NULL, 0, 0
)
SELECT
    row_number() OVER downwards - 1 AS point_no,
    threshold,
    sum(negatives) OVER downwards / nullif(sum(negatives) OVER (), 0) AS fpr,
    sum(positives) OVER downwards / nullif(sum(positives) OVER (), 0) AS tpr
FROM points
WINDOW downwards AS (ORDER BY threshold DESC NULLS FIRST)
