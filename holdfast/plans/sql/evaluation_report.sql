WITH ${holdout},
scored AS (SELECT *, [candidate, data_split] AS grp, probability AS score, 0.5 AS threshold FROM holdout),
${metrics}
SELECT grp[1] AS candidate, grp[2] AS data_split, * EXCLUDE (grp, n, churners) FROM metrics
