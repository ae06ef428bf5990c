WITH ${log_lines},
probes AS (
    SELECT *, row_number() OVER in_order AS probe_no, lead(event_time) OVER in_order AS next_time
    FROM request_events WHERE request_path IN ('/health', '/ready')
    WINDOW in_order AS (PARTITION BY replica_name, request_path ORDER BY event_time, line_id)
),
failures AS (
    SELECT *, probe_no - row_number() OVER (PARTITION BY replica_name, request_path ORDER BY probe_no) AS run
    FROM probes WHERE status_code != 200
)
SELECT first(line_id ORDER BY probe_no) AS first_line_id, replica_name, request_path,
       min(event_time) AS started_at, count(*) AS failed_probes, last(next_time ORDER BY probe_no) AS recovered_at
FROM failures GROUP BY replica_name, request_path, run HAVING count(*) >= 3
