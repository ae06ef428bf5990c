${labelled},
customers AS (SELECT customerid AS row_id, * FROM subscribers),
${stored_cells},
training_cells AS (
    SELECT *, feature IN ('tenure', 'monthlycharges', 'totalcharges') AS is_numeric
    FROM stored_cells WHERE row_id IN (SELECT customerid FROM labelled)
),
medians AS (
    SELECT feature, median(cell::DOUBLE) AS fill FROM training_cells WHERE is_numeric GROUP BY ALL
),
quartiles AS (
    SELECT feature, fill, quantile_cont(coalesce(cell::DOUBLE, fill), [0.25, 0.75]) AS q
    FROM training_cells JOIN medians USING (feature) GROUP BY ALL
),
inputs(model_version, feature, fill_number, fill_text, low, high) AS (
    SELECT 'fitted', feature, fill, NULL, q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])
    FROM quartiles
    UNION ALL
    SELECT 'fitted', feature, NULL, first(cell ORDER BY n DESC, cell), NULL, NULL
    FROM (SELECT feature, cell, count(cell) AS n FROM training_cells WHERE NOT is_numeric GROUP BY ALL)
    GROUP BY feature
),
${prepared},
vocabulary AS (
    SELECT feature, cell, row_number() OVER (PARTITION BY feature ORDER BY cell)::INT - 1 AS code
    FROM (SELECT DISTINCT feature, cell FROM prepared_cells
          WHERE row_id IN (SELECT customerid FROM labelled)
            AND (feature = 'tenure_group' OR feature IN (SELECT feature FROM inputs WHERE low IS NULL)))
)
