WITH ${predictions},
binned AS (
    SELECT *, {'model_version': model_version, 'week_start': date_trunc('week', scored_at)::DATE} AS grp
    FROM predictions
),
${score_shares},
shifts AS (
    SELECT grp, ${psi} AS psi
    FROM (SELECT *, first(share) OVER (PARTITION BY grp.model_version, bin_no ORDER BY grp) AS baseline_share
          FROM score_shares)
    GROUP BY grp
)
SELECT grp.model_version, grp.week_start, count(*) AS predictions, avg(churn_probability) AS mean_probability,
       avg(flagged::INT) AS flagged_rate, psi, psi > 0.2 AS drifted
FROM binned JOIN shifts USING (grp) GROUP BY ALL
