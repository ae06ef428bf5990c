WITH ${predictions}
SELECT customerid, prediction_id, scored_at, model_version, churn_probability, flagged AS churn_prediction
FROM predictions WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, prediction_id DESC) = 1
