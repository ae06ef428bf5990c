WITH ${fitted_on_labelled},
${fields},
standardised AS (
    FROM (SELECT row_id, feature, (number - mean) / if(deviation = 0, 1, deviation) AS z
          FROM prepared_cells JOIN (
              SELECT feature, avg(number) AS mean, stddev_pop(number) AS deviation FROM prepared_cells
              WHERE row_id IN (SELECT customerid FROM labelled) GROUP BY ALL) USING (feature))
    PIVOT (any_value(z) FOR feature IN (tenure, monthlycharges, totalcharges, avg_monthly_charge, num_addons))
),
slots AS (
    SELECT row_id, list((prepared_cells.cell = vocabulary.cell)::INT ORDER BY field_no NULLS LAST, code) AS one_hot
    FROM prepared_cells JOIN vocabulary USING (feature) LEFT JOIN fields ON field = feature
    WHERE code > 0 GROUP BY row_id
)
SELECT row_id AS customerid, standardised.* EXCLUDE (row_id), has_internet, has_phone, is_month_to_month,
       is_electronic_check, coalesce(one_hot, []) AS one_hot
FROM prepared JOIN standardised USING (row_id) LEFT JOIN slots USING (row_id)
