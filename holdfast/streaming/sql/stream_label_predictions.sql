WITH ${predictions},
${outcomes}
SELECT prediction_id, customerid, outcome_id, churned,
       if(flagged = (churned = 1), 't', 'f') || if(flagged, 'p', 'n') AS confusion_cell
FROM predictions JOIN outcomes USING (customerid, month_start)
