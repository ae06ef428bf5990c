predictions AS (
    SELECT DISTINCT *, date_trunc('month', scored_at)::DATE AS month_start,
           churn_probability >= threshold AS flagged, least(floor(10 * churn_probability), 9) AS bin_no
    FROM prediction_log WHERE churn_probability IS NOT NULL
)
