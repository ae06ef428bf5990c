WITH RECURSIVE models AS (FROM model_registry WHERE model_version = '2.1.0'),
customers AS (SELECT customerid AS row_id, * FROM subscribers),
${scores},
contributions AS (
    SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), 0)
    FROM (SELECT row_id, feature, sum(effect) - avg(sum(effect)) OVER (PARTITION BY feature) AS centred
          FROM term_effects GROUP BY row_id, feature)
    PIVOT (any_value(centred) FOR feature IN (
        ${categoricals}, tenure, monthlycharges, totalcharges, avg_monthly_charge, tenure_group,
        has_internet, has_phone, num_addons, is_month_to_month, is_electronic_check))
)
SELECT row_id AS customerid, avg(margin) OVER () AS base_value, margin, contributions.* EXCLUDE (row_id)
FROM scores JOIN contributions USING (row_id)
