-- The scorecard's precision, recall and F1 per outcome and on average.
-- uses: score_passengers
WITH classes AS (
    SELECT
        label,
        coalesce(avg((survived = code)::INT) FILTER (predicted = code), 0) AS "precision",
        coalesce(avg((predicted = code)::INT) FILTER (survived = code), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (survived = code) AS support
    FROM (VALUES ('died', 0), ('survived', 1)) AS outcomes (label, code)
    LEFT JOIN score_passengers ON survived IN (0, 1) AND code IN (survived, predicted)
    GROUP BY label
)
SELECT * FROM classes
UNION ALL
SELECT 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT
    'weighted',
    sum("precision" * support) / greatest(sum(support), 1),
    sum(recall * support) / greatest(sum(support), 1),
    sum(f1 * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes
