WITH ${roc_points}
SELECT * EXCLUDE (churners, stayers), tp / nullif(churners, 0) AS tpr, fp / nullif(stayers, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM roc_points
