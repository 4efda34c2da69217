-- Passengers by how their class flags add up.
SELECT
    count(*) AS row_count,
    count(*) FILTER (flags < 1) AS below_one,
    count(*) FILTER (flags = 1) AS exactly_one,
    count(*) FILTER (flags > 1) AS above_one,
    exactly_one = row_count AS passed
FROM (SELECT list_sum([0, first_class, second_class, third_class]) AS flags FROM passengers)
