-- Each valid request's features with every saved model's probability.
WITH model_input AS MATERIALIZED (
    SELECT features.*, request_id AS row_id, transaction_id, timestamp
    FROM (${request_features}) AS features JOIN scoring_requests USING (request_id)
)
SELECT * FROM (${scored_rows})
