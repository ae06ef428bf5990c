WITH ${numeric_cells},
clipped AS (
    SELECT *, if(x IS NULL, NULL, least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS y
    FROM numeric_cells LEFT JOIN fitted USING (feature)
)
SELECT customerid, max(y) FILTER (feature = 'tenure') AS tenure,
       max(y) FILTER (feature = 'monthlycharges') AS monthlycharges,
       max(y) FILTER (feature = 'totalcharges') AS totalcharges,
       coalesce(bool_or(abs(x - y) > 0.000001), false) AS is_outlier
FROM clipped GROUP BY customerid
