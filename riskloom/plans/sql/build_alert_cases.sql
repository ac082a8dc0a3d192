-- Each customer's alerts, gathered into cases that end after a day without one.
WITH alerts AS (
    SELECT customer_id, transaction_id, timestamp, amount, is_fraud,
        max(probability) AS probability,
        floor(epoch(timestamp)) AS second
    FROM (${scored_transactions})
    WHERE model_name = 'live'
    GROUP BY ALL
    HAVING max(probability) >= 0.5
), spaced AS (
    SELECT *, coalesce(second - lag(second) OVER in_order > 86400, true) AS opens
    FROM alerts
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS case_no
    FROM spaced
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
)
SELECT customer_id, case_no,
    min(timestamp) AS first_alert_at,
    max(timestamp) AS last_alert_at,
    count(*) AS alert_count,
    sum(amount) AS amount_sum,
    max(probability) AS max_probability,
    first(transaction_id ORDER BY probability DESC, transaction_id) AS top_transaction_id,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (is_fraud IS NULL) AS unlabelled_count
FROM numbered
GROUP BY customer_id, case_no
