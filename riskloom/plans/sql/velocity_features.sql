-- The customer's activity in the windows that end at every transaction.
WITH source AS (SELECT * FROM bank_transactions)
SELECT transaction_id, customer_id, txn_count_1h, txn_count_6h, txn_count_24h, txn_count_7d,
    amount_sum_1h, amount_sum_6h, amount_sum_24h, amount_sum_7d,
    amount_avg_7d, amount_avg_30d, amount_max_7d, amount_max_30d
FROM (${described_rows})
