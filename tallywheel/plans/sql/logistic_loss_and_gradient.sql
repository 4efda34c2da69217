-- The scorecard's mean cross-entropy and its gradient.
-- uses: score_passengers
SELECT
    count(*) AS row_count,
    avg(-ln(if(survived = 1, clipped, 1 - clipped))) AS loss,
    avg(probability - survived) AS grad_bias,
    avg((probability - survived) * sex) AS grad_sex,
    avg((probability - survived) * age) AS grad_age,
    avg((probability - survived) * first_class) AS grad_first_class,
    avg((probability - survived) * second_class) AS grad_second_class
FROM (SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS clipped FROM score_passengers)
WHERE survived IN (0, 1)
