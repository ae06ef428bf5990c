WITH RECURSIVE ${requests},
${production},
customers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM request_records JOIN verdicts USING (request_id) WHERE status_code = 200
),
${scores}
SELECT request_id, record_no, received_at, probability AS churn_probability,
       probability >= threshold AS churn_prediction, model_version
FROM scores JOIN customers USING (row_id)
