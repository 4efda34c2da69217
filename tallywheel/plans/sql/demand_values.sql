-- The numeric columns of the prepared dataset in long form, nulls included.
-- uses: final_dataset
SELECT *
FROM (
    SELECT row_number() OVER (ORDER BY f) AS row_id, COLUMNS(* EXCLUDE (datetime, conditions))::DOUBLE
    FROM final_dataset AS f
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
