-- The model's features, in model order.
amount, amount_zscore, is_high_amount, is_low_amount, amount_change, amount_vs_avg_7d,
amount_vs_max_30d, hour_of_day, day_of_week, day_of_month, is_weekend, is_night, is_salary_week,
time_since_last_txn, is_city_change, is_same_merchant, txn_sequence, txn_count_1h, txn_count_6h,
txn_count_24h, txn_count_7d, amount_sum_1h, amount_sum_6h, amount_sum_24h, amount_sum_7d,
unique_merchants_7d, unique_cities_7d, balance_before, balance_after, balance_change_pct,
balance_impact_ratio, is_low_balance, is_large_withdrawal, merchant_txn_count, merchant_avg_amount,
is_first_merchant_txn, category_risk_score, customer_total_txns, transaction_type_encoded,
status_encoded, city_tier_encoded, is_credit_encoded
