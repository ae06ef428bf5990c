WITH ${holdout}
SELECT candidate, data_split, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS customers,
       avg(probability) AS mean_probability, avg(churned) AS churn_rate
FROM holdout GROUP BY ALL
