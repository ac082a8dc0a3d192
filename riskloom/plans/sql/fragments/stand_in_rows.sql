-- The features of each row_id in "requests", by the conventions of training if "aligned".
WITH payments AS (
    SELECT *, 'SUCCESS' AS status, false AS is_credit FROM requests
)
SELECT row_id, amount, balance_before,
    0::DOUBLE AS amount_zscore, 0 AS is_high_amount, 0 AS is_low_amount,
    0::DOUBLE AS amount_change, 1::DOUBLE AS amount_vs_avg_7d, 0.5::DOUBLE AS amount_vs_max_30d,
    coalesce(hour_of_day, hour(timestamp))::INT AS hour_of_day,
    if(aligned, dayofweek(timestamp) + 1, isodow(timestamp))::INT AS day_of_week,
    day(timestamp)::INT AS day_of_month,
    (isodow(timestamp) >= 6)::INT AS is_weekend,
    (coalesce(hour_of_day, hour(timestamp)) <= 5)::INT AS is_night,
    (day(timestamp) <= 7)::INT AS is_salary_week,
    coalesce(nullif(time_since_last_txn, if(aligned, NULL, 0)), 3600) AS time_since_last_txn,
    coalesce(nullif(txn_count_24h, if(aligned, NULL, 0)), 5) AS txn_count_24h,
    coalesce(nullif(amount_sum_24h, if(aligned, NULL, 0)), 3 * amount) AS amount_sum_24h,
    if(is_new_city, 1, 0) AS is_city_change,
    if(is_new_merchant, 1, 0) AS is_first_merchant_txn,
    0 AS is_same_merchant, 100 AS txn_sequence,
    1::BIGINT AS txn_count_1h, 3::BIGINT AS txn_count_6h, 30::BIGINT AS txn_count_7d,
    amount AS amount_sum_1h, 2 * amount AS amount_sum_6h, 15 * amount AS amount_sum_7d,
    10 AS unique_merchants_7d, 1 AS unique_cities_7d,
    balance_before - amount AS balance_after,
    if(balance_before > 0, -amount / balance_before, 0) AS balance_change_pct,
    if(balance_before > 0, amount / balance_before, if(aligned, 0, 1)) AS balance_impact_ratio,
    (balance_after < 10000)::INT AS is_low_balance,
    (balance_impact_ratio > 0.3)::INT AS is_large_withdrawal,
    1000::BIGINT AS merchant_txn_count, amount AS merchant_avg_amount,
    300::BIGINT AS customer_total_txns,
    if(merchant_category = 'income' AND NOT aligned, 0.2, ${category_risk}) AS category_risk_score,
    ${encoded_columns}
FROM payments
