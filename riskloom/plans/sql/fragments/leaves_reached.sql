-- The leaf that each row_id in "model_input" reaches in every tree of every saved model.
WITH trees AS (
    SELECT model_name, tree_no,
        list(node_no ORDER BY node_no) AS node_nos,
        list(feature_no ORDER BY node_no) AS tested,
        list(threshold ORDER BY node_no) AS thresholds,
        list(leaf_value ORDER BY node_no) AS leaf_values,
        [list_position(node_nos, child) FOR child IN list(left_no ORDER BY node_no)] AS lefts,
        [list_position(node_nos, child) FOR child IN list(right_no ORDER BY node_no)] AS rights
    FROM model_nodes LEFT JOIN (${feature_order}) USING (feature)
    GROUP BY model_name, tree_no
), inputs AS MATERIALIZED (
    SELECT row_id, [${feature_names}]::DOUBLE[] AS features FROM model_input
)
SELECT row_id, model_name, tree_no, leaf_values[depth_6] AS leaf_value
FROM (
    -- Trees are at most six splits deep. A leaf has no children, so a row stays once it is there.
    SELECT *,
        coalesce(if(features[tested[1]] < thresholds[1], lefts[1], rights[1]), 1) AS depth_1,
        coalesce(if(features[tested[depth_1]] < thresholds[depth_1],
                    lefts[depth_1], rights[depth_1]), depth_1) AS depth_2,
        coalesce(if(features[tested[depth_2]] < thresholds[depth_2],
                    lefts[depth_2], rights[depth_2]), depth_2) AS depth_3,
        coalesce(if(features[tested[depth_3]] < thresholds[depth_3],
                    lefts[depth_3], rights[depth_3]), depth_3) AS depth_4,
        coalesce(if(features[tested[depth_4]] < thresholds[depth_4],
                    lefts[depth_4], rights[depth_4]), depth_4) AS depth_5,
        coalesce(if(features[tested[depth_5]] < thresholds[depth_5],
                    lefts[depth_5], rights[depth_5]), depth_5) AS depth_6
    FROM inputs, trees
)
