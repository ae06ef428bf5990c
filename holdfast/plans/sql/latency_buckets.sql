WITH ${log_lines},
daily AS (
    SELECT event_time::DATE AS event_day, request_path, le,
           count(*) FILTER (le = '+Inf' OR latency_ms <= try_cast(le AS DECIMAL(6, 3)) * 1000) AS requests
    FROM (SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10',
                            '+Inf']) AS le
          FROM request_events WHERE latency_ms IS NOT NULL)
    GROUP BY ALL
)
SELECT *, (sum(requests) OVER (PARTITION BY request_path, le ORDER BY event_day))::BIGINT AS requests_to_date
FROM daily
