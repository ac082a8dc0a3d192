-- Each labelled transaction's probability after every tree of every saved model.
WITH model_input AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM (${build_feature_table})
    WHERE is_fraud IS NOT NULL
)
SELECT model_name, tree_no AS round_no, is_fraud,
    1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY row_id, model_name ORDER BY tree_no)::DOUBLE))
        AS probability
FROM (SELECT * REPLACE (leaf_value::DECIMAL(18, 16) AS leaf_value) FROM (${leaves_reached}))
JOIN model_input USING (row_id)
