-- The live model's verdict on every transaction.
SELECT customer_id, txn_sequence, transaction_id, is_fraud, probability,
    ${prediction} AS prediction,
    ${risk_level} AS risk_level
FROM (${scored_transactions})
WHERE model_name = 'live'
