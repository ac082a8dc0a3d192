-- All quality measures for every population in "cases".
WITH counts AS (
    SELECT population,
        count(*) AS row_count,
        count(*) FILTER (is_fraud) AS fraud_count,
        count(*) FILTER (NOT is_fraud AND probability < 0.5) AS true_negatives,
        count(*) FILTER (NOT is_fraud AND probability >= 0.5) AS false_positives,
        count(*) FILTER (is_fraud AND probability < 0.5) AS false_negatives,
        count(*) FILTER (is_fraud AND probability >= 0.5) AS true_positives,
        ${log_loss} AS log_loss
    FROM cases
    GROUP BY population
), areas AS (
    SELECT population,
        sum(fraud * (all_legitimate - false_alarms + legitimate / 2) / all_fraud / all_legitimate)
            AS roc_auc,
        sum(fraud / all_fraud * caught / (caught + false_alarms)) AS pr_auc
    FROM (${thresholds})
    GROUP BY population
)
SELECT *,
    (true_positives + true_negatives) / row_count AS accuracy,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision,
    coalesce(true_positives / nullif(fraud_count, 0), 0) AS recall,
    coalesce(2 * true_positives / nullif(true_positives + false_positives + fraud_count, 0), 0)
        AS f1
FROM counts JOIN areas USING (population)
