WITH ${numeric_cells},
widths(feature, width) AS (VALUES ('tenure', 5), ('monthlycharges', 25), ('totalcharges', 500)),
binned AS (
    SELECT feature, x, churn,
           if(x = 20 * width, 19, greatest(least(floor(x / width), 20), -1))::INT AS bin_no
    FROM numeric_cells JOIN widths USING (feature) WHERE x IS NOT NULL
)
SELECT feature, bin_no, count(x) AS customers, count(x) FILTER (churn = 'Yes') AS churners,
       count(x) FILTER (churn = 'No') AS stayers
FROM (SELECT feature, unnest(range(-1, 21))::INT AS bin_no FROM widths)
LEFT JOIN binned USING (feature, bin_no) GROUP BY ALL
