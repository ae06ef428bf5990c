WITH RECURSIVE ${production},
customers AS (SELECT customerid AS row_id, * FROM subscribers WHERE churn IS DISTINCT FROM 'Yes'),
${scores}
SELECT customerid, probability AS churn_probability,
       row_number() OVER (ORDER BY margin DESC, customerid) AS overall_rank,
       coalesce(contract, '(missing)') AS segment,
       row_number() OVER (PARTITION BY segment ORDER BY margin DESC, customerid) AS segment_rank,
       (10 * (overall_rank - 1) // count(*) OVER () + 1)::INT AS risk_decile
FROM scores JOIN customers USING (row_id)
