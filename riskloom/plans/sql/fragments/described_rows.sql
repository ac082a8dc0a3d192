-- Each of the rows in "source" with every feature, before nulls are filled.
WITH numbered AS MATERIALIZED (
    SELECT *,
        epoch(date_trunc('second', timestamp))::BIGINT AS second,
        row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id)::INT
            AS txn_sequence
    FROM source
), windowed AS (
    SELECT *,
        coalesce(second - lag(second) OVER sequence, 0) AS time_since_last_txn,
        coalesce(lag(amount) OVER sequence, 0) AS prev_amount,
        if(city <> lag(city) OVER sequence, 1, 0) AS is_city_change,
        if(merchant_name = lag(merchant_name) OVER sequence, 1, 0) AS is_same_merchant,
        (txn_sequence = min(txn_sequence) OVER (PARTITION BY customer_id, merchant_name))::INT
            AS is_first_merchant_txn,
        txn_sequence = min(txn_sequence) OVER (PARTITION BY customer_id, device_id)
            AS is_new_device,
        count(*) OVER last_1h AS txn_count_1h,
        count(*) OVER last_6h AS txn_count_6h,
        count(*) OVER last_24h AS txn_count_24h,
        count(*) OVER last_7d AS txn_count_7d,
        sum(amount) OVER last_1h AS amount_sum_1h,
        sum(amount) OVER last_6h AS amount_sum_6h,
        sum(amount) OVER last_24h AS amount_sum_24h,
        sum(amount) OVER last_7d AS amount_sum_7d,
        avg(amount) OVER last_7d AS amount_avg_7d,
        avg(amount) OVER last_30d AS amount_avg_30d,
        max(amount) OVER last_7d AS amount_max_7d,
        max(amount) OVER last_30d AS amount_max_30d,
        (count(DISTINCT merchant_name) OVER last_7d)::INT AS unique_merchants_7d,
        (count(DISTINCT city) OVER last_7d)::INT AS unique_cities_7d,
        count(*) OVER customer AS customer_total_txns,
        if(min(amount) OVER customer < max(amount) OVER customer,
           (amount - avg(amount) OVER customer) / stddev_samp(amount) OVER customer,
           0) AS amount_distance,
        if(min(hour(timestamp)) OVER customer < max(hour(timestamp)) OVER customer,
           (hour(timestamp) - avg(hour(timestamp)) OVER customer)
               / stddev_samp(hour(timestamp)) OVER customer,
           0) AS hour_distance
    FROM numbered
    WINDOW
        customer AS (PARTITION BY customer_id),
        sequence AS (PARTITION BY customer_id ORDER BY txn_sequence),
        last_1h AS (PARTITION BY customer_id ORDER BY second RANGE 3600 PRECEDING),
        last_6h AS (PARTITION BY customer_id ORDER BY second RANGE 21600 PRECEDING),
        last_24h AS (PARTITION BY customer_id ORDER BY second RANGE 86400 PRECEDING),
        last_7d AS (PARTITION BY customer_id ORDER BY second RANGE 604800 PRECEDING),
        last_30d AS (PARTITION BY customer_id ORDER BY second RANGE 2592000 PRECEDING)
), merchants AS (
    SELECT merchant_name,
        count(*) AS merchant_txn_count,
        avg(amount) AS merchant_avg_amount,
        count(*) FILTER (is_fraud) AS merchant_fraud_count
    FROM source
    GROUP BY merchant_name
)
SELECT *,
    if(prev_amount > 0, (amount - prev_amount) / prev_amount, 0) AS amount_change,
    if(abs(amount_distance) > 1e-9, amount_distance, 0) AS amount_zscore,
    if(abs(hour_distance) > 1e-9, hour_distance, 0) AS hour_zscore,
    (amount_distance > 2)::INT AS is_high_amount,
    (amount_distance < -2)::INT AS is_low_amount,
    if(amount_avg_7d > 0, amount / amount_avg_7d, 1) AS amount_vs_avg_7d,
    if(amount_max_30d > 0, amount / amount_max_30d, 1) AS amount_vs_max_30d,
    ${category_risk} AS category_risk_score,
    ${calendar_columns},
    ${balance_columns},
    ${encoded_columns}
FROM windowed LEFT JOIN merchants USING (merchant_name)
