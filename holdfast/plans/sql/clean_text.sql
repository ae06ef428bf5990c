WITH ${stripped}
SELECT record_id, regexp_replace(lower(COLUMNS(* EXCLUDE (record_id, seniorcitizen))), '[^\pL\pM\pN]+', '_', 'g')
FROM (SELECT record_id, ${categoricals} FROM stripped)
