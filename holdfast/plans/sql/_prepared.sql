-- Needs stored_cells and inputs(model_version, feature, fill_number, fill_text, low, high).
filled AS (
    SELECT model_version, row_id, feature,
           CASE WHEN low IS NULL THEN coalesce(cell, fill_text)
                ELSE least(greatest(coalesce(cell::DOUBLE, fill_number), low), high)::VARCHAR
           END AS cell
    FROM stored_cells JOIN inputs USING (feature)
),
prepared AS (
    SELECT *, ${derived_columns}
    FROM (SELECT * REPLACE (tenure::DOUBLE AS tenure, monthlycharges::DOUBLE AS monthlycharges,
                            totalcharges::DOUBLE AS totalcharges)
          FROM filled PIVOT (any_value(cell) FOR feature IN (
              ${categoricals}, tenure, monthlycharges, totalcharges)))
),
prepared_cells AS MATERIALIZED (
    SELECT *, try_cast(cell AS DOUBLE) AS number
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM prepared)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (row_id, model_version))))
)
