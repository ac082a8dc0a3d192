-- The candidate model's quality after each of its trees.
WITH cases AS MATERIALIZED (
    SELECT round_no AS population, probability, is_fraud
    FROM (${staged_scores})
    WHERE model_name = 'candidate'
)
SELECT population AS round_no, log_loss, roc_auc, pr_auc
FROM (SELECT DISTINCT tree_no AS population FROM model_nodes WHERE model_name = 'candidate')
LEFT JOIN (${quality}) USING (population)
