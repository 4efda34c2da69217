-- Hourly demand in 50 equal bins, as it is and on a log scale.
-- uses: final_dataset
WITH scaled AS (
    SELECT 'raw' AS scale, total_count::DOUBLE AS value FROM final_dataset
    UNION ALL
    SELECT 'log', ln(1 + total_count) FROM final_dataset
),
ranges AS (
    SELECT
        scale,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        if(min(value) = max(value), 1, max(value) - min(value)) / 50 AS width
    FROM scaled
    GROUP BY scale
),
placed AS (
    SELECT scale, value, least(floor((value - low) / width + 1e-9) + 1, 50)::INT AS bin_no
    FROM scaled
    JOIN ranges USING (scale)
)
SELECT
    scale,
    bin_no,
    low + (bin_no - 1) * width AS lower_edge,
    low + bin_no * width AS upper_edge,
    count(value) AS row_count
FROM (SELECT *, unnest(generate_series(1, 50))::INT AS bin_no FROM ranges)
LEFT JOIN placed USING (scale, bin_no)
GROUP BY scale, bin_no, low, width
