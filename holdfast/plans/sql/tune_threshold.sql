WITH ${roc_points},
chosen AS (
    SELECT candidate, threshold, tp / (tp + fp) AS "precision", if(tp = 0, 0, tp / churners) AS recall,
           2 * tp / (tp + fp + churners) AS f1, recall >= 0.60 AND "precision" >= 0.65 AS feasible
    FROM roc_points WHERE data_split = 'validation'
    QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY feasible DESC, f1 DESC, threshold DESC) = 1
),
scored AS (
    SELECT candidate AS grp, churned, probability, probability AS score, threshold
    FROM holdout JOIN chosen USING (candidate) WHERE data_split = 'test'
),
${metrics}
SELECT chosen.*, coalesce(metrics."precision", 0) AS test_precision,
       coalesce(metrics.recall, 0) AS test_recall, coalesce(metrics.f1, 0) AS test_f1
FROM chosen LEFT JOIN metrics ON grp = candidate
