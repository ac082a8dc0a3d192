-- Every transaction against the same customer's previous one.
WITH source AS (SELECT * FROM bank_transactions)
SELECT customer_id, txn_sequence, transaction_id, time_since_last_txn, prev_amount, amount_change,
    is_city_change, is_same_merchant
FROM (${described_rows})
