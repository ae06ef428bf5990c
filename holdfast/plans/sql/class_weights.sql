WITH ${labelled}
SELECT customerid, churned,
       count(*) OVER () / (count(DISTINCT churned) OVER () * count(*) OVER (PARTITION BY churned))
           AS balanced_weight,
       if(churned = 1, sum(1 - churned) OVER () / sum(churned) OVER (), 1) AS positive_weight
FROM labelled
