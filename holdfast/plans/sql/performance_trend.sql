WITH ${predictions},
${outcomes},
scored AS (
    SELECT {'model_version': model_version, 'month_start': month_start} AS grp, customerid, churned,
           churn_probability AS probability, churn_probability AS score, threshold
    FROM predictions JOIN outcomes USING (customerid, month_start)
),
${metrics}
SELECT grp.model_version, grp.month_start, n AS predictions, customers, auc, "precision", recall,
       first(auc) OVER history - auc AS auc_drop,
       first("precision") OVER history - "precision" AS precision_drop,
       first(recall) OVER history - recall AS recall_drop
FROM metrics JOIN (SELECT grp, count(DISTINCT customerid) AS customers FROM scored GROUP BY grp) USING (grp)
WINDOW history AS (PARTITION BY grp.model_version ORDER BY grp.month_start)
