WITH ${typed},
delivered AS (
    SELECT delivery_id, feature, cell, count(*) / sum(count(*)) OVER (PARTITION BY delivery_id, feature) AS share
    FROM (SELECT * REPLACE (seniorcitizen::VARCHAR AS seniorcitizen) FROM typed)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (${categoricals})) GROUP BY 1, 2, 3
),
baseline AS (
    SELECT feature, cell, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS baseline_share
    FROM (SELECT * REPLACE (seniorcitizen::VARCHAR AS seniorcitizen) FROM subscribers)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (${categoricals})) GROUP BY 1, 2
),
bins AS (
    SELECT delivery_id, feature, cell, max(share) AS share, max(baseline_share) AS baseline_share
    FROM (FROM delivered
          UNION ALL BY NAME
          FROM (SELECT DISTINCT delivery_id, feature FROM delivered) JOIN baseline USING (feature))
    GROUP BY ALL
)
SELECT delivery_id, feature, ${psi} AS psi,
       count(cell) FILTER (baseline_share IS NULL) AS new_values, psi > 0.2 AS drifted
FROM bins GROUP BY delivery_id, feature
