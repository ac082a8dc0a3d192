-- The live model's response to every request in an acceptable body.
WITH requests AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, false AS aligned
    FROM (${parse_request_payloads})
    QUALIFY bool_and(is_valid) OVER (PARTITION BY payload_id)
), model_input AS MATERIALIZED (${stand_in_rows})
SELECT payload_id, item_no, transaction_id,
    ${verdict_columns},
    count(*) OVER payload AS total,
    count(*) FILTER (probability >= 0.5) OVER payload AS fraud_count
FROM (${scored_rows}) JOIN requests USING (row_id)
WHERE model_name = 'live'
WINDOW payload AS (PARTITION BY payload_id)
