WITH ${log_lines}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       count(*) AS requests, avg((status_code // 100 = 5)::INT) AS error_rate,
       avg((status_code IN (400, 422))::INT) AS invalid_rate,
       if(error_rate > 0.01, 'critical', 'warning') AS severity
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM request_events)
WHERE request_path IN ('/predict', '/predict/batch')
GROUP BY 1 HAVING error_rate > 0.001 OR invalid_rate > 0.005
