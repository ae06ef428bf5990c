WITH ${holdout},
scored AS (
    SELECT [candidate, dimension, coalesce(segment, '(missing)')] AS grp, churned, probability,
           probability AS score, 0.5 AS threshold
    FROM (FROM holdout LEFT JOIN subscribers USING (customerid) WHERE data_split = 'test')
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (contract, internetservice, paymentmethod))
),
${metrics}
SELECT grp[1] AS candidate, grp[2] AS dimension, grp[3] AS segment, n AS customers, churners, auc,
       "precision", recall, brier
FROM metrics
