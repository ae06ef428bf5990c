WITH ${log_lines}
SELECT line_id, 'request' AS line_kind, event_time,
       if(json_type(doc, 'level') = 'VARCHAR', doc ->> 'level', NULL) AS log_level,
       if(json_type(doc, 'environment') = 'VARCHAR', doc ->> 'environment', NULL) AS environment,
       if(json_type(doc, 'request_id') = 'VARCHAR', doc ->> 'request_id', NULL) AS request_id,
       if(json_type(doc, 'method') = 'VARCHAR', doc ->> 'method', NULL) AS http_method,
       request_path, status_code, latency_ms
FROM request_events
UNION ALL BY NAME
SELECT line_id, if(doc IS NULL, 'malformed', 'other') AS line_kind
FROM log_lines ANTI JOIN request_events USING (line_id)
