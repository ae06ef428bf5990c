WITH RECURSIVE ${production},
customers AS (SELECT customerid AS row_id, * FROM subscribers),
${scores}
SELECT row_id AS customerid, probability AS churn_probability, probability >= threshold AS churn_prediction,
       threshold, model_version
FROM scores
