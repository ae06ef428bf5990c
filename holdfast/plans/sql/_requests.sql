${fields},
payloads AS (
    SELECT DISTINCT request_id, received_at, endpoint, if(json_valid(payload), payload, NULL)::JSON AS doc
    FROM scoring_requests
),
requests AS (
    SELECT request_id, received_at,
           CASE WHEN endpoint != '/predict/batch' THEN if(json_type(doc) = 'OBJECT', [doc], NULL)
                WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records[*]')
           END AS items
    FROM payloads
),
request_cells AS (
    SELECT request_id, record_no, received_at, spec.field, spec.field_no,
           json_type(item, spec.header) AS json_kind, item ->> spec.header AS written,
           if(json_kind IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(written AS DOUBLE), NULL) AS number,
           CASE WHEN spec.kind = 'string' AND json_kind = 'VARCHAR' THEN written
                WHEN spec.kind = 'double' THEN number::VARCHAR
                WHEN spec.kind = 'int' AND number = floor(number) THEN try_cast(number AS INT)::VARCHAR
           END AS cell,
           coalesce(cell IS NULL OR number NOT BETWEEN 0 AND spec.high AND spec.kind != 'string'
                    OR NOT list_contains(spec.allowed, cell), false) AS is_bad
    FROM (SELECT *, unnest((SELECT list(fields) FROM fields WHERE field_no BETWEEN 2 AND 20)) AS spec
          FROM (SELECT request_id, received_at, generate_subscripts(items, 1)::INT AS record_no,
                       unnest(items) AS item
                FROM requests))
),
request_records AS (
    SELECT * REPLACE (seniorcitizen::INT AS seniorcitizen, tenure::INT AS tenure,
                      monthlycharges::DOUBLE AS monthlycharges, totalcharges::DOUBLE AS totalcharges)
    FROM (SELECT request_id, record_no, received_at, field, cell FROM request_cells)
    PIVOT (any_value(cell) FOR field IN (${categoricals}, tenure, monthlycharges, totalcharges))
),
verdicts AS (
    SELECT request_id,
           CASE WHEN items IS NULL OR ill_typed THEN 422
                WHEN len(items) > 1000 OR bad > 0 THEN 400 ELSE 200 END AS status_code,
           len(items)::INT AS records, if(items IS NULL, NULL, coalesce(bad, 0))::INT AS bad_records,
           first_bad_record, first_bad_field
    FROM requests LEFT JOIN (
        SELECT request_id, bool_or(cell IS NULL) AS ill_typed, count(DISTINCT record_no) AS bad,
               min(record_no) AS first_bad_record,
               first(field ORDER BY record_no, field_no) AS first_bad_field
        FROM request_cells WHERE is_bad GROUP BY request_id) USING (request_id)
)
