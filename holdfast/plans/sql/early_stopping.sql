WITH RECURSIVE ${labelled},
${production},
customers AS (SELECT customerid AS row_id, * FROM labelled),
${scores},
scored AS (
    SELECT tree_no AS grp, churned, sum(effect) OVER (PARTITION BY row_id ORDER BY tree_no) AS score,
           0.5 AS probability, 0.5 AS threshold
    FROM leaves JOIN customers USING (row_id)
),
${metrics},
aucs AS MATERIALIZED (SELECT grp AS round_no, auc FROM metrics WHERE auc IS NOT NULL),
run(round_no, auc, best_no, best_auc) AS (
    SELECT round_no, auc, round_no, auc FROM aucs WHERE round_no = 1
    UNION ALL
    SELECT aucs.round_no, aucs.auc, if(aucs.auc - best_auc > 0.001, aucs.round_no, best_no),
           if(aucs.auc - best_auc > 0.001, aucs.auc, best_auc)
    FROM run JOIN aucs ON aucs.round_no = run.round_no + 1 WHERE run.round_no < best_no + 50
)
SELECT round_no, auc, round_no = max(best_no) OVER () AS is_best FROM run
