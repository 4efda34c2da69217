-- Distinct passengers with floored age and the small-family flag.
-- uses: finite_passengers
SELECT
    sex,
    try_cast(floor(age) AS INT) AS age,
    first_class,
    second_class,
    survived,
    if(family_size < 4, 1, 0) AS family_size_lt4
FROM (SELECT DISTINCT * FROM finite_passengers)
