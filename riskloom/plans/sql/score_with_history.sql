-- Every valid request's verdict on real history, beside its verdict without.
WITH model_input AS MATERIALIZED (SELECT *, request_id AS row_id FROM (${history_request_features}))
SELECT request_id, transaction_id, ${verdict_columns}, prediction_without_history
FROM (${scored_rows})
JOIN (
    SELECT request_id, transaction_id, prediction AS prediction_without_history
    FROM (${score_requests})
) USING (request_id)
WHERE model_name = 'live'
