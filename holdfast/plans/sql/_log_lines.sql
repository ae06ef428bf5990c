log_objects AS (
    SELECT DISTINCT line_id, replica_name,
           CASE WHEN json_valid(log_line) THEN if(json_type(log_line) = 'OBJECT', log_line, NULL) END AS doc
    FROM service_logs
),
log_lines AS (
    SELECT line_id, replica_name, doc,
           CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ))) END AS event_time,
           if(json_type(doc, 'path') = 'VARCHAR', doc ->> 'path', NULL) AS request_path,
           if(json_type(doc, 'status_code') LIKE '%INT', try_cast(doc ->> 'status_code' AS INT), NULL)
               AS status_code,
           if(json_type(doc, 'latency_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'latency_ms' AS DOUBLE), NULL) AS latency_ms
    FROM log_objects
),
request_events AS (
    FROM log_lines WHERE event_time IS NOT NULL AND request_path IS NOT NULL AND status_code IS NOT NULL
)
