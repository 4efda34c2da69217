-- The 20 earliest times that occur more than once in each audited dataset.
-- uses: audited_times
SELECT
    dataset,
    datetime,
    (row_number() OVER (PARTITION BY dataset ORDER BY datetime))::INT AS place,
    count(*) AS occurrences
FROM audited_times
WHERE year(datetime) IN (2011, 2012)
GROUP BY dataset, datetime
HAVING count(*) > 1
QUALIFY place <= 20
