-- Whether every body was accepted, and its totals if so.
WITH totals AS (SELECT DISTINCT payload_id, total, fraud_count FROM (${score_json_payloads}))
SELECT payload_id, kind,
    is_valid IS NULL AS accepted,
    if(accepted, coalesce(total, 0), NULL) AS total,
    if(accepted, coalesce(fraud_count, 0), NULL) AS fraud_count
FROM request_payloads
LEFT JOIN totals USING (payload_id)
LEFT JOIN (SELECT DISTINCT payload_id, is_valid FROM (${parse_request_payloads}) WHERE NOT is_valid)
    USING (payload_id)
