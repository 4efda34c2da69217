-- The area under the ROC curve of each measure, from the survivors' mean ranks.
-- uses: labelled_measures
WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM labelled_measures
    WINDOW upwards AS (PARTITION BY column_name ORDER BY value)
)
SELECT
    column_name AS score_column,
    count(*) FILTER (outcome = 1) AS positives,
    count(*) FILTER (outcome = 0) AS negatives,
    coalesce((avg(mean_rank) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(negatives, 0), 'NaN'::DOUBLE) AS auc
FROM (SELECT unnest(['age', 'family_size', 'fare']) AS column_name)
LEFT JOIN ranked USING (column_name)
GROUP BY column_name
