WITH ${holdout},
reach AS (
    SELECT candidate, threshold_percent,
           count(*) FILTER (probability >= threshold_percent / 100) AS contacted,
           count(*) FILTER (probability >= threshold_percent / 100 AND churned = 1) AS churners_reached
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_percent FROM holdout WHERE data_split = 'test')
    GROUP BY ALL
)
SELECT *, saved_revenue - campaign_cost AS net_value
FROM (SELECT *, churners_reached * (SELECT coalesce(avg(totalcharges), 0) FROM subscribers) AS saved_revenue,
             contacted * 50::DOUBLE AS campaign_cost
      FROM reach)
