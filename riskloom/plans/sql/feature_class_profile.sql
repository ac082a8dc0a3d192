-- The distribution of every feature in each class.
WITH model_input AS (
    SELECT *, is_fraud AS row_id FROM (${build_feature_table}) WHERE is_fraud IS NOT NULL
)
SELECT feature, row_id AS is_fraud,
    count(*) AS row_count,
    avg(value) AS mean_value,
    stddev_samp(value) * (min(value) < max(value))::INT AS std_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM (${feature_values})
GROUP BY feature, row_id
