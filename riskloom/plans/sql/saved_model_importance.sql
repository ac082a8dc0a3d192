-- Every saved model's features by the mean gain of their splits.
WITH scores AS (
    SELECT model_name, feature, feature_no,
        count(gain) AS split_count,
        coalesce(avg(gain), 0) AS score
    FROM (SELECT DISTINCT model_name FROM model_nodes) AS models
    JOIN (${feature_order}) AS features ON true
    LEFT JOIN (SELECT * FROM model_nodes WHERE NOT is_leaf) USING (model_name, feature)
    GROUP BY ALL
)
SELECT model_name, feature, split_count,
    coalesce(score / nullif(sum(score) OVER (PARTITION BY model_name), 0), 0) AS importance,
    row_number() OVER (PARTITION BY model_name ORDER BY score DESC, feature_no)::INT
        AS importance_rank,
    importance_rank <= 10 AS in_top_ten
FROM scores
