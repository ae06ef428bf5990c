WITH ${numeric_cells}
SELECT customerid, feature, (x - mean) / if(deviation = 0, 1, deviation) AS standard_scaled,
       (x - low) / if(high = low, 1, high - low) AS minmax_scaled,
       (x - q2) / if(q3 = q1, 1, q3 - q1) AS robust_scaled
FROM numeric_cells LEFT JOIN fitted USING (feature)
