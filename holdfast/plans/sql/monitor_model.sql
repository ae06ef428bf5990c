WITH ${predictions},
${outcomes},
binned AS (SELECT *, month_start AS grp FROM predictions),
${score_shares},
shifts AS (
    SELECT grp, ${psi} AS score_psi
    FROM (SELECT *, first(share) OVER (PARTITION BY bin_no ORDER BY grp) AS baseline_share FROM score_shares)
    GROUP BY grp
),
scored AS (
    SELECT grp, churned, churn_probability AS probability, churn_probability AS score, threshold
    FROM binned JOIN outcomes USING (customerid, month_start)
    QUALIFY row_number() OVER (PARTITION BY customerid, grp ORDER BY scored_at DESC, prediction_id DESC) = 1
),
${metrics}
SELECT grp AS month_start, predictions, flagged_rate, score_psi, score_psi > 0.2 AS shift_warning,
       coalesce(n, 0) AS labelled, auc, coalesce("precision", 0) AS "precision",
       coalesce(recall, 0) AS recall, first(auc) OVER (ORDER BY grp) - auc AS auc_drop
FROM (SELECT grp, count(*) AS predictions, avg(flagged::INT) AS flagged_rate FROM binned GROUP BY grp)
JOIN shifts USING (grp) LEFT JOIN metrics USING (grp)
