labelled AS (
    SELECT *, (churn = 'Yes')::INT AS churned FROM subscribers WHERE churn IN ('Yes', 'No')
)
