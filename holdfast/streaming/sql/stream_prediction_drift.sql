WITH ${predictions},
binned AS (
    SELECT scored_at::DATE AS grp, bin_no, flagged FROM predictions
    UNION ALL
    SELECT NULL, least(floor(10 * probability), 9), NULL FROM (SELECT DISTINCT * FROM candidate_scores)
    WHERE candidate = 'boosted_categorical' AND data_split = 'validation' AND probability IS NOT NULL
),
${score_shares},
shifts AS (
    SELECT grp, ${psi} AS psi FROM score_shares
    LEFT JOIN (SELECT bin_no, share AS baseline_share FROM score_shares WHERE grp IS NULL) USING (bin_no)
    GROUP BY grp
)
SELECT grp AS score_day, count(*) AS predictions, avg(flagged::INT) AS flagged_rate, psi,
       psi > 0.2 AS shift_warning
FROM binned JOIN shifts USING (grp) GROUP BY ALL
