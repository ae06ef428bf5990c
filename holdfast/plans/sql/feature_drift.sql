WITH inputs AS (
    SELECT date_trunc('month', scored_at)::DATE AS month_start, * FROM (SELECT DISTINCT * FROM prediction_log)
    UNION ALL BY NAME
    FROM subscribers
),
cells AS (
    FROM (SELECT month_start,
                 COLUMNS('^(tenure|monthlycharges|totalcharges|contract|internetservice|paymentmethod)$')::VARCHAR
          FROM inputs)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (month_start))))
),
deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::INT]) AS cuts
    FROM (SELECT feature, list_sort(list(cell::DOUBLE)) AS sorted FROM cells
          WHERE month_start IS NULL AND cell IS NOT NULL
            AND feature IN ('tenure', 'monthlycharges', 'totalcharges') GROUP BY feature)
),
shares AS (
    SELECT month_start, feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
    FROM (SELECT *, if(cuts IS NULL OR cell IS NULL, cell,
                       len(list_filter(cuts, lambda cut: cut < cell::DOUBLE))::VARCHAR) AS bin
          FROM cells LEFT JOIN deciles USING (feature))
    GROUP BY 1, 2, 3
),
bins AS (
    SELECT month_start, feature, bin, max(share) AS share, max(baseline_share) AS baseline_share
    FROM (FROM shares
          UNION ALL BY NAME
          FROM (SELECT DISTINCT month_start, feature FROM shares)
          JOIN (SELECT feature, bin, share AS baseline_share FROM shares WHERE month_start IS NULL) USING (feature))
    WHERE month_start IS NOT NULL GROUP BY ALL
)
SELECT month_start, feature, ${psi} AS psi, coalesce(max(share) FILTER (bin IS NULL), 0) AS null_rate,
       coalesce(max(baseline_share) FILTER (bin IS NULL), 0) AS baseline_null_rate, psi > 0.2 AS drifted
FROM bins GROUP BY month_start, feature
