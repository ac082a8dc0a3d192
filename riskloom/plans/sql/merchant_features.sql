-- Every transaction's merchant profile, first-visit flag and category risk.
WITH source AS (SELECT * FROM bank_transactions)
SELECT transaction_id, merchant_txn_count, merchant_avg_amount, merchant_fraud_count,
    is_first_merchant_txn, category_risk_score
FROM (${described_rows})
