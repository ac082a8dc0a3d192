-- The feature table of the rows in "source".
SELECT transaction_id, customer_id, timestamp, ${feature_names}, is_fraud
FROM (
    SELECT * REPLACE (
        coalesce(balance_before, 0) AS balance_before,
        coalesce(balance_after, 0) AS balance_after,
        coalesce(balance_change_pct, 0) AS balance_change_pct,
        coalesce(merchant_txn_count, 0) AS merchant_txn_count,
        coalesce(merchant_avg_amount, 0) AS merchant_avg_amount
    )
    FROM (${described_rows})
)
