WITH cells AS (
    SELECT customerid, unnest(range(6)) AS feature_no,
           unnest(['tenure', 'monthlycharges', 'totalcharges', 'avg_monthly_charge', 'num_addons',
                   'tenure_x_monthly']) AS feature,
           unnest([tenure::DOUBLE, monthlycharges, totalcharges, avg_monthly_charge, num_addons,
                   tenure * monthlycharges]) AS x
    FROM (SELECT *, ${derived_columns} FROM subscribers)
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pairs,
           if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation,
           coalesce(abs(correlation) > 0.95, false) AS redundant
    FROM cells a JOIN cells b USING (customerid) WHERE a.feature_no < b.feature_no GROUP BY 1, 2
)
SELECT *, bool_or(redundant) OVER (PARTITION BY feature_b) AS feature_b_dropped FROM measured
