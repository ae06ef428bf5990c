WITH ${log_lines}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
       quantile_cont(latency_ms, 0.95) AS p95_ms, avg((status_code // 100 = 5)::INT) AS error_rate,
       avg((status_code IN (400, 422))::INT) AS invalid_rate,
       CASE WHEN p95_ms > 300 THEN 'critical' WHEN p95_ms > 150 THEN 'warning' ELSE 'ok' END AS latency_level,
       CASE WHEN error_rate > 0.01 THEN 'critical' WHEN error_rate > 0.001 THEN 'warning' ELSE 'ok' END
           AS error_level,
       if(invalid_rate > 0.005, 'warning', 'ok') AS input_level, error_rate <= 0.005 AS availability_met
FROM request_events WHERE request_path IN ('/predict', '/predict/batch') GROUP BY 1
