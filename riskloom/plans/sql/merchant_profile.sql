-- Every merchant's volume, usual amount and confirmed fraud.
SELECT merchant_name,
    count(*) AS merchant_txn_count,
    avg(amount) AS merchant_avg_amount,
    count(*) FILTER (is_fraud) AS merchant_fraud_count
FROM bank_transactions
GROUP BY merchant_name
