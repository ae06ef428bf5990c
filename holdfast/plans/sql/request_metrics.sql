WITH ${log_lines}
SELECT date_trunc('hour', event_time) AS hour_start, request_path, count(*) AS requests,
       count(*) FILTER (status_code // 100 = 2) AS ok_count,
       count(*) FILTER (status_code // 100 = 4) AS client_errors,
       count(*) FILTER (status_code // 100 = 5) AS server_errors, server_errors / requests AS error_rate,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM request_events GROUP BY 1, 2
