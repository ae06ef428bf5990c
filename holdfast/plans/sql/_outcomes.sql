outcomes AS (
    SELECT customerid, billing_month AS month_start, outcome_id, (churn = 'Yes')::INT AS churned
    FROM churn_outcomes
    QUALIFY churn IN ('Yes', 'No') AND 1 = row_number() OVER (
        PARTITION BY customerid, billing_month ORDER BY recorded_at DESC, outcome_id DESC)
)
