-- The customer's and the merchant's profile up to the second of every transaction.
WITH known AS (
    SELECT transaction_id, merchant_name,
        count(*) OVER customer AS customer_total_txns,
        avg(amount) OVER customer AS customer_avg_amount,
        if(min(amount) OVER customer < max(amount) OVER customer,
           (amount - avg(amount) OVER customer) / stddev_samp(amount) OVER customer,
           0) AS distance,
        count(*) OVER merchant AS visits,
        avg(amount) OVER merchant AS usual_amount,
        count(*) FILTER (is_fraud) OVER merchant_before AS earlier_fraud
    FROM (SELECT *, epoch(date_trunc('second', timestamp))::BIGINT AS second FROM bank_transactions)
    WINDOW
        customer AS (PARTITION BY customer_id ORDER BY second),
        merchant AS (PARTITION BY merchant_name ORDER BY second),
        merchant_before AS (
            PARTITION BY merchant_name ORDER BY second
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
)
SELECT transaction_id, customer_total_txns, customer_avg_amount,
    if(abs(distance) > 1e-9, distance, 0) AS amount_zscore,
    if(merchant_name IS NULL, 0, visits) AS merchant_txn_count,
    if(merchant_name IS NULL, 0, usual_amount) AS merchant_avg_amount,
    if(merchant_name IS NULL, 0, earlier_fraud) AS merchant_prior_fraud_count
FROM known
