-- Transactions far above their customer's mean, with the 24 hours up to each.
WITH source AS (SELECT * FROM bank_transactions)
SELECT transaction_id, customer_id, timestamp, amount, amount_zscore, txn_count_24h, amount_sum_24h
FROM (${described_rows})
WHERE amount_zscore > 2
