WITH ${labelled},
named AS (
    SELECT churned, coalesce(COLUMNS(* EXCLUDE (churned))::VARCHAR, '(missing)')
    FROM (SELECT churned, ${categoricals}, ${tenure_group} AS tenure_group FROM labelled)
)
SELECT dimension, segment, count(*) AS customers, sum(churned)::BIGINT AS churners,
       avg(churned) AS churn_rate, avg(churned) / (SELECT nullif(avg(churned), 0) FROM labelled) AS lift
FROM (SELECT *, contract || '|' || tenure_group AS contract_tenure, 'all' AS overall FROM named)
UNPIVOT (segment FOR dimension IN (COLUMNS(* EXCLUDE (churned))))
GROUP BY dimension, segment
