-- The size of the feature table.
SELECT count(*) AS row_count, 42 AS feature_count, count(*) FILTER (is_fraud) AS fraud_count
FROM bank_transactions
