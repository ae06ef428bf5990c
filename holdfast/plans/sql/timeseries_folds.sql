WITH ranked AS (
    SELECT prediction_id, row_number() OVER (ORDER BY scored_at, prediction_id) AS time_rank,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT prediction_id, scored_at FROM prediction_log)
)
SELECT prediction_id, time_rank,
       if(n - time_rank < 5 * (n // 6), 5 - (n - time_rank) // (n // 6), NULL)::INT AS test_fold,
       CASE WHEN test_fold IS NULL THEN 1 WHEN test_fold < 5 THEN test_fold + 1 END AS first_train_fold
FROM ranked
