-- Finite ages, family sizes and fares of the passengers with a valid outcome.
-- uses: passenger_values
SELECT column_name, value, outcome
FROM passenger_values
WHERE column_name IN ('age', 'family_size', 'fare') AND value IS NOT NULL AND outcome IN (0, 1)
