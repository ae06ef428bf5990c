WITH ${stripped},
variants AS (
    SELECT * EXCLUDE (record_id, exported_at), count(*) AS copies, min(record_id) AS first_id
    FROM stripped WHERE customerid IS NOT NULL GROUP BY ALL
)
SELECT delivery_id, customerid, sum(copies)::BIGINT AS records, count(*) AS variants,
       count(*) > 1 AS conflicting, min(first_id) AS first_record_id
FROM variants GROUP BY ALL HAVING sum(copies) > 1
