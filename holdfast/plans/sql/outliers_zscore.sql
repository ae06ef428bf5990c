WITH ${numeric_cells},
scores AS (
    SELECT *, if(deviation = 0, 0 * x, (x - mean) / deviation) AS z
    FROM numeric_cells LEFT JOIN fitted USING (feature)
)
SELECT customerid, max(z) FILTER (feature = 'tenure') AS tenure_z,
       max(z) FILTER (feature = 'monthlycharges') AS monthlycharges_z,
       max(z) FILTER (feature = 'totalcharges') AS totalcharges_z
FROM scores GROUP BY customerid HAVING coalesce(max(abs(z)), 0) <= 3
