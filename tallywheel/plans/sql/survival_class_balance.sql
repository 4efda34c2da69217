-- The share of each outcome code, with the overall survival rate.
SELECT
    survived,
    count(*) AS row_count,
    count(*) / (SELECT count(survived) FROM passengers) AS share,
    (SELECT avg(survived) FROM passengers) AS overall_rate
FROM passengers
WHERE survived IS NOT NULL
GROUP BY survived
