WITH ${log_lines}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, request_path, status_code,
       count(*) AS requests, sum(latency_ms) AS latency_sum_ms, max(latency_ms) AS latency_max_ms
FROM request_events GROUP BY ALL
