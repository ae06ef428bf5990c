WITH RECURSIVE ${labelled},
models AS (FROM model_registry),
customers AS (SELECT customerid AS row_id, * FROM labelled),
${scores},
scored AS (SELECT *, model_version AS grp, margin AS score FROM scores JOIN customers USING (row_id)),
${metrics},
judged AS (
    SELECT model_version, auc, "precision", recall,
           coalesce(auc >= 0.85 AND recall >= 0.60 AND "precision" >= 0.65, false) AS meets_gates,
           stage AS old_stage
    FROM models JOIN metrics ON grp = model_version
),
promoted AS (
    SELECT model_version FROM judged WHERE meets_gates AND old_stage = 'Staging'
    ORDER BY auc DESC, model_version LIMIT 1
)
SELECT *, CASE WHEN model_version IN (FROM promoted) THEN 'Production'
               WHEN old_stage = 'Production' AND EXISTS (FROM promoted) THEN 'Archived'
               ELSE old_stage END AS new_stage
FROM judged
