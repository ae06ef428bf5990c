${typed},
${fields},
cells AS (
    FROM stripped
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (record_id, delivery_id, exported_at))))
),
numbers AS (
    SELECT record_id, unnest(['seniorcitizen', 'tenure', 'monthlycharges', 'totalcharges']) AS field,
           unnest([seniorcitizen::DOUBLE, tenure, monthlycharges, totalcharges]) AS number
    FROM typed
),
broken_cells AS (
    SELECT record_id, delivery_id, field,
           CASE WHEN kind != 'string' AND number IS NULL THEN 'type'
                WHEN number NOT BETWEEN 0 AND high THEN if(field = 'seniorcitizen', 'domain', 'range')
                WHEN NOT list_contains(allowed, cell) THEN 'domain' END AS rule_name
    FROM cells JOIN fields USING (field) LEFT JOIN numbers USING (record_id, field)
    WHERE cell IS NOT NULL AND rule_name IS NOT NULL
    UNION ALL
    SELECT record_id, delivery_id, 'totalcharges', 'consistency' FROM typed
    WHERE round(abs(totalcharges - tenure * monthlycharges), 2) > 1
)
