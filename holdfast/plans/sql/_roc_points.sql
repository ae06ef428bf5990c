${holdout},
roc_points AS (
    SELECT DISTINCT candidate, data_split, dense_rank() OVER falling AS point_no,
           probability AS threshold,
           (sum(churned) OVER falling)::BIGINT AS tp, (sum(1 - churned) OVER falling)::BIGINT AS fp,
           sum(churned) OVER whole AS churners, sum(1 - churned) OVER whole AS stayers
    FROM holdout
    WINDOW whole AS (PARTITION BY candidate, data_split),
           falling AS (PARTITION BY candidate, data_split ORDER BY probability DESC)
)
