-- The scorecard's confusion counts, accuracy, precision, recall and F1.
-- uses: score_passengers
SELECT
    count(*) FILTER (survived = 1 AND predicted = 1) AS tp,
    count(*) FILTER (survived = 0 AND predicted = 1) AS fp,
    count(*) FILTER (survived = 0 AND predicted = 0) AS tn,
    count(*) FILTER (survived = 1 AND predicted = 0) AS fn,
    avg((survived = predicted)::INT) AS accuracy,
    coalesce(avg(survived) FILTER (predicted = 1), 0) AS "precision",
    coalesce(avg(predicted) FILTER (survived = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM score_passengers
WHERE survived IN (0, 1)
