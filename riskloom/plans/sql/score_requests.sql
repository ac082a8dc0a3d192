-- The live model's response to every valid request.
SELECT request_id, transaction_id, ${verdict_columns}
FROM (${scored_requests})
WHERE model_name = 'live'
