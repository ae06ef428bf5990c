WITH ${holdout},
scored AS (
    SELECT *, candidate AS grp, probability AS score, 0.5 AS threshold
    FROM holdout WHERE data_split = 'validation'
),
${metrics},
placed AS (
    SELECT grp AS candidate,
           row_number() OVER (ORDER BY auc DESC NULLS LAST, f1 DESC, "precision" DESC, recall DESC,
                                       round(brier, 12), grp)::INT AS place,
           auc, accuracy, "precision", recall, f1, brier,
           coalesce(auc >= 0.85 AND recall >= 0.60 AND "precision" >= 0.65, false) AS meets_gates
    FROM metrics
)
SELECT *, meets_gates AND accuracy >= 0.80 AND brier <= 0.20 AS meets_targets,
       place IS NOT DISTINCT FROM (SELECT min(place) FROM placed WHERE meets_gates) AS winner
FROM placed
