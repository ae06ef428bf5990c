WITH ${broken_cells},
raw_cells AS (
    FROM subscriber_extracts
    UNPIVOT (raw_value FOR field IN (COLUMNS(* EXCLUDE (record_id, delivery_id, exported_at))))
)
SELECT record_id, field AS field_name, rule_name, delivery_id, raw_value
FROM broken_cells JOIN raw_cells USING (record_id, delivery_id, field)
