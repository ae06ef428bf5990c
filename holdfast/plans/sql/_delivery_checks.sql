${broken_cells},
breaks AS (
    SELECT delivery_id, count(*) FILTER (rule_name = 'type') AS types,
           count(*) FILTER (rule_name = 'range') AS ranges,
           count(*) FILTER (rule_name = 'domain') AS domains,
           count(*) FILTER (rule_name = 'consistency') AS consistency
    FROM (SELECT DISTINCT delivery_id FROM stripped) LEFT JOIN broken_cells USING (delivery_id) GROUP BY ALL
),
gaps AS (
    SELECT delivery_id, max(missing / n) AS missing_column, sum(missing) / sum(n) AS missing_total
    FROM (SELECT delivery_id, field, count(*) AS n, n - count(cell) AS missing FROM cells GROUP BY 1, 2)
    GROUP BY ALL
),
repeats AS (
    SELECT delivery_id, sum(copies - 1) / sum(copies) AS duplicate_rows
    FROM (SELECT * EXCLUDE (record_id, exported_at), count(*) AS copies FROM stripped GROUP BY ALL)
    GROUP BY ALL
),
keys_and_labels AS (
    SELECT delivery_id, count(customerid) - count(DISTINCT customerid) AS unique_id,
           avg(CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS class_balance
    FROM stripped GROUP BY ALL
),
checks AS (
    SELECT *, coalesce(CASE check_name WHEN 'duplicate_rows' THEN observed <= 0.01
                                       WHEN 'missing_column' THEN observed <= 0.10
                                       WHEN 'missing_total' THEN observed <= 0.05
                                       WHEN 'class_balance' THEN observed BETWEEN 0.15 AND 0.50
                                       ELSE observed = 0 END, false) AS passed
    FROM (SELECT delivery_id, COLUMNS(* EXCLUDE (delivery_id))::DOUBLE
          FROM breaks NATURAL JOIN gaps NATURAL JOIN repeats NATURAL JOIN keys_and_labels)
    UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(* EXCLUDE (delivery_id))))
)
