-- Needs customers(row_id, the 19 features) and models, some rows of the registry.
inputs AS (SELECT model_version, unnest(inputs, max_depth := 2) FROM models),
terms AS (SELECT model_version, unnest(terms, max_depth := 2) FROM models),
nodes AS MATERIALIZED (SELECT model_version, unnest(nodes, max_depth := 2) FROM models),
${stored_cells},
${prepared},
visits AS (
    SELECT model_version, row_id, tree_no, node_no
    FROM prepared JOIN nodes USING (model_version) WHERE node_no = 0
    UNION ALL
    SELECT model_version, row_id, tree_no,
           if(number <= cut OR list_contains(categories, cell), left_no, right_no)
    FROM visits JOIN nodes USING (model_version, tree_no, node_no)
    JOIN prepared_cells USING (model_version, row_id, feature)
),
leaves AS (
    SELECT model_version, row_id, tree_no, leaf_value AS effect
    FROM visits JOIN nodes USING (model_version, tree_no, node_no) WHERE feature IS NULL
),
term_effects AS (
    SELECT model_version, row_id, feature,
           weight * if(category IS NULL, (number - center) / spread, (cell = category)::INT) AS effect
    FROM prepared_cells JOIN terms USING (model_version, feature)
),
scores AS (
    SELECT model_version, row_id, threshold, intercept + total AS margin,
           1 / (1 + exp(-margin)) AS probability
    FROM (SELECT model_version, row_id, sum(effect) AS total FROM leaves GROUP BY ALL
          UNION ALL
          SELECT model_version, row_id, sum(effect ORDER BY effect) FROM term_effects GROUP BY ALL)
    JOIN models USING (model_version)
)
