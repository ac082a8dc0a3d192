-- The features that every valid request would get as the next transaction at its time.
WITH requests AS (
    SELECT request_id, customer_id, timestamp, amount, transaction_type, merchant_name,
        merchant_category, city, balance_before,
        balance_before - amount AS balance_after, 'SUCCESS' AS status, false AS is_credit
    FROM (${valid_requests})
), own_rows AS (
    SELECT request_id, past.amount, past.merchant_name, past.city, past.timestamp,
        past.transaction_id, date_diff('second', past.timestamp, requests.timestamp) AS age
    FROM requests JOIN bank_transactions AS past
        ON past.customer_id = requests.customer_id AND past.timestamp <= requests.timestamp
    UNION ALL
    SELECT request_id, amount, merchant_name, city, timestamp, NULL, 0 FROM requests
), customers AS (
    SELECT request_id,
        count(*) AS customer_total_txns,
        avg(amount) AS usual_amount,
        if(min(amount) < max(amount), stddev_samp(amount), NULL) AS spread,
        count(*) FILTER (age <= 3600) AS txn_count_1h,
        count(*) FILTER (age <= 21600) AS txn_count_6h,
        count(*) FILTER (age <= 86400) AS txn_count_24h,
        count(*) FILTER (age <= 604800) AS txn_count_7d,
        sum(amount) FILTER (age <= 3600) AS amount_sum_1h,
        sum(amount) FILTER (age <= 21600) AS amount_sum_6h,
        sum(amount) FILTER (age <= 86400) AS amount_sum_24h,
        sum(amount) FILTER (age <= 604800) AS amount_sum_7d,
        max(amount) FILTER (age <= 2592000) AS amount_max_30d,
        (count(DISTINCT merchant_name) FILTER (age <= 604800))::INT AS unique_merchants_7d,
        (count(DISTINCT city) FILTER (age <= 604800))::INT AS unique_cities_7d,
        list(DISTINCT merchant_name) FILTER (transaction_id IS NOT NULL) AS visited,
        arg_max(struct_pack(age, amount, merchant_name, city), (timestamp, transaction_id))
            FILTER (transaction_id IS NOT NULL) AS previous
    FROM own_rows
    GROUP BY request_id
), merchants AS (
    SELECT request_id,
        count(past.amount) + 1 AS merchant_txn_count,
        (coalesce(sum(past.amount), 0) + requests.amount) / merchant_txn_count
            AS merchant_avg_amount
    FROM requests LEFT JOIN bank_transactions AS past
        ON past.merchant_name = requests.merchant_name AND past.timestamp <= requests.timestamp
    GROUP BY request_id, requests.amount
)
SELECT request_id, ${feature_names}
FROM (
    SELECT *,
        if(abs(amount - usual_amount) / spread > 1e-9, (amount - usual_amount) / spread, 0)
            AS amount_zscore,
        (amount_zscore > 2)::INT AS is_high_amount,
        (amount_zscore < -2)::INT AS is_low_amount,
        if(previous.amount > 0, (amount - previous.amount) / previous.amount, 0) AS amount_change,
        amount / (amount_sum_7d / txn_count_7d) AS amount_vs_avg_7d,
        amount / amount_max_30d AS amount_vs_max_30d,
        coalesce(previous.age, 0) AS time_since_last_txn,
        if(city <> previous.city, 1, 0) AS is_city_change,
        if(merchant_name = previous.merchant_name, 1, 0) AS is_same_merchant,
        customer_total_txns::INT AS txn_sequence,
        if(list_contains(visited, merchant_name), 0, 1) AS is_first_merchant_txn,
        ${category_risk} AS category_risk_score,
        ${calendar_columns},
        ${balance_columns},
        ${encoded_columns}
    FROM requests JOIN customers USING (request_id) JOIN merchants USING (request_id)
)
