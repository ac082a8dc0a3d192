-- The headline figures of every training run.
SELECT model_name, model_file,
    42 AS num_features,
    (SELECT string_agg(feature, ',' ORDER BY feature_no) FROM (${feature_order})) AS feature_names,
    coalesce(TRY_CAST(document ->> 'roc_auc' AS DOUBLE), 0) AS roc_auc,
    coalesce(TRY_CAST(document ->> 'precision' AS DOUBLE), 0) AS precision,
    coalesce(TRY_CAST(document ->> 'recall' AS DOUBLE), 0) AS recall,
    coalesce(TRY_CAST(document ->> 'f1' AS DOUBLE), 0) AS f1,
    coalesce(document ->> 'training_date', 'unknown') AS training_date
FROM (SELECT *, TRY_CAST(metrics_json AS JSON) AS document FROM saved_models)
