-- Needs scored(grp, churned, score, probability, threshold). The AUC is the rank-sum statistic.
ranked AS (
    SELECT *, probability >= threshold AS flagged,
           rank() OVER (PARTITION BY grp ORDER BY score)
               + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS mid_rank
    FROM scored
),
metrics AS (
    SELECT grp, count(*) AS n, sum(churned)::BIGINT AS churners,
           count(*) FILTER (flagged AND churned = 1) AS tp,
           count(*) FILTER (flagged AND churned = 0) AS fp,
           churners - tp AS fn, n - churners - fp AS tn, (tp + tn) / n AS accuracy,
           if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / churners) AS recall,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
           (sum(mid_rank * churned) - churners * (churners + 1) / 2)
               / nullif(churners * (n - churners), 0) AS auc,
           avg((probability - churned) ** 2) AS brier,
           avg(-ln(greatest(if(churned = 1, probability, 1 - probability), 1e-15))) AS log_loss
    FROM ranked GROUP BY grp
)
