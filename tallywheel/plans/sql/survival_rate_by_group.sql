-- Survival rates by sex and by ticket class.
SELECT 'sex' AS feature, sex::VARCHAR AS category, count(*) AS row_count, avg(survived) AS survival_rate
FROM passengers
WHERE sex IS NOT NULL AND survived IS NOT NULL
GROUP BY sex
UNION ALL
SELECT 'ticket_class', 'first', count(survived), avg(survived) FROM passengers WHERE first_class = 1
UNION ALL
SELECT 'ticket_class', 'second', count(survived), avg(survived) FROM passengers WHERE second_class = 1
UNION ALL
SELECT 'ticket_class', 'third', count(survived), avg(survived) FROM passengers WHERE third_class = 1
