numeric_cells AS (
    SELECT customerid, churn,
           unnest(['tenure', 'monthlycharges', 'totalcharges']) AS feature,
           unnest([tenure::DOUBLE, monthlycharges, totalcharges]) AS x
    FROM subscribers
),
fitted AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM numeric_cells WHERE churn IN ('Yes', 'No') AND x IS NOT NULL GROUP BY feature
)
