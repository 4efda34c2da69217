-- Passengers with non-finite numbers as null.
SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare)
FROM passengers
