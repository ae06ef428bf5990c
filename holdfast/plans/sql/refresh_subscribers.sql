WITH ${broken_cells},
winners AS (
    SELECT * EXCLUDE (delivery_id, exported_at) FROM typed
    WHERE customerid IS NOT NULL
      AND record_id NOT IN (SELECT record_id FROM broken_cells WHERE rule_name != 'consistency')
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY exported_at DESC, record_id DESC) = 1
)
SELECT *, if(customerid IN (SELECT customerid FROM subscribers), 'updated', 'inserted') AS change_kind
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS change_kind FROM subscribers ANTI JOIN winners USING (customerid)
