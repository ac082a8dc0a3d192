-- The names of a request's missing or out-of-range fields.
concat_ws(
    ',',
    if(transaction_id IS NULL, 'transaction_id', NULL),
    if(customer_id IS NULL, 'customer_id', NULL),
    if(isfinite(amount) AND amount > 0, NULL, 'amount'),
    if(transaction_type IS NULL, 'transaction_type', NULL),
    if(merchant_name IS NULL, 'merchant_name', NULL),
    if(merchant_category IS NULL, 'merchant_category', NULL),
    if(city IS NULL, 'city', NULL),
    if(timestamp IS NULL, 'timestamp', NULL),
    if(isfinite(balance_before) AND balance_before >= 0, NULL, 'balance_before'),
    if(device_id IS NULL, 'device_id', NULL),
    if(hour_of_day NOT BETWEEN 0 AND 23, 'hour_of_day', NULL),
    if(NOT isfinite(time_since_last_txn) OR time_since_last_txn < 0, 'time_since_last_txn', NULL),
    if(txn_count_24h < 0, 'txn_count_24h', NULL),
    if(NOT isfinite(amount_sum_24h) OR amount_sum_24h < 0, 'amount_sum_24h', NULL)
)
