-- Each row of "model_input" with every saved model's probability.
SELECT *
FROM model_input
JOIN (
    SELECT row_id, model_name, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_no))) AS probability
    FROM (${leaves_reached})
    GROUP BY row_id, model_name
) USING (row_id)
