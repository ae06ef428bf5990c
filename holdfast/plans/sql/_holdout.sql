holdout AS (
    SELECT DISTINCT * FROM candidate_scores WHERE churned IS NOT NULL AND probability IS NOT NULL
)
