WITH cells AS (
    SELECT *, if(column_name IN ('tenure', 'monthlycharges', 'totalcharges'), cell::DOUBLE, NULL) AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count FROM cells
    WHERE cell IS NOT NULL AND x IS NULL AND column_name != 'customerid' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT column_name, count(*) - count(cell) AS null_count, avg((cell IS NULL)::INT) AS null_share,
       count(DISTINCT cell) AS distinct_count, top_value, top_count, avg(x) AS mean,
       stddev_pop(x) AS stddev, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM cells LEFT JOIN commonest USING (column_name) GROUP BY ALL
