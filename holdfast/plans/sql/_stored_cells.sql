-- Needs customers(row_id, the 19 features).
stored_cells AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR
          FROM (SELECT row_id, ${categoricals}, tenure, monthlycharges,
                       coalesce(totalcharges, tenure * monthlycharges, 0) AS totalcharges
                FROM customers))
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
)
