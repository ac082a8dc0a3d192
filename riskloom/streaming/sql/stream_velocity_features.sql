-- Every transaction's trailing counts and sums, with redelivered rows counted once.
WITH source AS (SELECT DISTINCT * FROM bank_transactions)
SELECT transaction_id, customer_id, txn_count_1h, txn_count_6h, txn_count_24h, txn_count_7d,
    amount_sum_1h, amount_sum_6h, amount_sum_24h, amount_sum_7d
FROM (${described_rows})
