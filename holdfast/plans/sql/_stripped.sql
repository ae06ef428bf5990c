unpadded AS (
    SELECT record_id, delivery_id, exported_at,
           regexp_replace(COLUMNS(* EXCLUDE (record_id, delivery_id, exported_at)),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM subscriber_extracts
),
stripped AS (
    SELECT record_id, delivery_id, exported_at,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (record_id, delivery_id, exported_at)),
                                 '^(NA|N/A|null|NULL)$', ''), '')
    FROM unpadded
)
