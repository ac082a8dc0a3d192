-- The first five rows of the feature table.
SELECT transaction_id, amount, amount_zscore, txn_count_24h, is_city_change, is_fraud
FROM (${build_feature_table})
ORDER BY transaction_id, txn_sequence
LIMIT 5
