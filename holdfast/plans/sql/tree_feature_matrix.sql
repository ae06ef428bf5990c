WITH ${fitted_on_labelled},
codes AS (
    FROM (SELECT row_id, feature, coalesce(code, -1) AS code
          FROM prepared_cells LEFT JOIN vocabulary USING (feature, cell))
    PIVOT (any_value(code) FOR feature IN (${categoricals}, tenure_group))
)
SELECT row_id AS customerid, codes.* EXCLUDE (row_id), tenure, monthlycharges, totalcharges,
       avg_monthly_charge, has_internet, has_phone, num_addons, is_month_to_month, is_electronic_check
FROM prepared JOIN codes USING (row_id)
