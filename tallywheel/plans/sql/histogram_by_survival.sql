-- Each measure in 20 equal bins, counted per outcome.
-- uses: labelled_measures
WITH ranges AS (
    SELECT
        column_name,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        if(min(value) = max(value), 1, max(value) - min(value)) / 20 AS width
    FROM labelled_measures
    GROUP BY column_name
),
placed AS (
    SELECT column_name, outcome, least(floor((value - low) / width + 1e-9) + 1, 20)::INT AS bin_no
    FROM labelled_measures
    JOIN ranges USING (column_name)
)
SELECT
    column_name,
    bin_no,
    low + (bin_no - 1) * width AS lower_edge,
    low + bin_no * width AS upper_edge,
    count(*) FILTER (outcome = 0) AS died_count,
    count(*) FILTER (outcome = 1) AS survived_count
FROM (SELECT *, unnest(generate_series(1, 20))::INT AS bin_no FROM ranges)
LEFT JOIN placed USING (column_name, bin_no)
GROUP BY column_name, bin_no, low, width
