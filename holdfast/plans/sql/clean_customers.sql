WITH ${broken_cells},
kept AS (FROM typed WHERE record_id NOT IN (SELECT record_id FROM broken_cells WHERE rule_name = 'range')),
categories AS (
    SELECT record_id, feature, cell
    FROM (SELECT * REPLACE (seniorcitizen::VARCHAR AS seniorcitizen) FROM kept)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (${categoricals}))
),
modes AS (
    SELECT feature, first(cell ORDER BY n DESC, cell) AS fill
    FROM (SELECT feature, cell, count(cell) AS n FROM categories GROUP BY ALL) GROUP BY ALL
),
filled_categories AS (
    FROM (SELECT record_id, feature, coalesce(cell, fill) AS cell FROM categories JOIN modes USING (feature))
    PIVOT (any_value(cell) FOR feature IN (${categoricals}))
),
filled_numbers AS (
    SELECT record_id, customerid,
           coalesce(kept.tenure, median(kept.tenure::DOUBLE) OVER ()) AS tenure,
           coalesce(kept.monthlycharges, median(kept.monthlycharges) OVER ()) AS monthlycharges,
           coalesce(kept.totalcharges, kept.tenure * kept.monthlycharges, 0) AS totalcharges,
           CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churned
    FROM kept
)
SELECT * REPLACE (seniorcitizen::INT AS seniorcitizen)
FROM filled_numbers JOIN filled_categories USING (record_id)
