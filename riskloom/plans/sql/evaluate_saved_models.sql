-- Every saved model against the labels.
WITH cases AS MATERIALIZED (
    SELECT model_name AS population, probability, is_fraud
    FROM (${scored_transactions})
    WHERE is_fraud IS NOT NULL
)
SELECT population AS model_name,
    coalesce(COLUMNS('^(row_count|true_.*|false_.*|accuracy|precision|recall|f1)$'), 0) AS '\0',
    roc_auc, pr_auc
FROM (SELECT DISTINCT model_name AS population FROM model_nodes)
LEFT JOIN (${quality}) USING (population)
