-- The scorecard's probability and prediction for each passenger who has its inputs.
-- uses: finite_passengers
SELECT
    sex,
    age,
    first_class,
    second_class,
    survived,
    if(z >= 0, 1, exp(-abs(z))) / (1 + exp(-abs(z))) AS probability,
    (z >= 0)::INT AS predicted
FROM (SELECT *, 1.5 - 2.5 * sex::DOUBLE - age / 32 + 2 * first_class::DOUBLE + second_class AS z FROM finite_passengers)
WHERE z IS NOT NULL
