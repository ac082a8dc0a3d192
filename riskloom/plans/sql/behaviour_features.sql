-- How unusual every transaction is for its customer.
WITH source AS (SELECT * FROM bank_transactions)
SELECT transaction_id, customer_total_txns, amount_zscore, is_high_amount, is_low_amount,
    hour_zscore, amount_vs_avg_7d, amount_vs_max_30d
FROM (${described_rows})
