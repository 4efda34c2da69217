-- The passenger columns in long form, nulls included, each value with its row's outcome.
-- uses: finite_passengers
SELECT *
FROM (
    SELECT row_number() OVER (ORDER BY p) AS row_id, survived AS outcome, COLUMNS(*)::DOUBLE
    FROM finite_passengers AS p
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, outcome))))
