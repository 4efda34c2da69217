-- The training table with its earlier 80% marked as training rows.
-- uses: engineered_features
SELECT *, if(row_no <= floor(0.8 * count(*) OVER ()), 'train', 'test') AS split
FROM engineered_features
