-- Every customer's usual amount and hour.
SELECT customer_id,
    count(*) AS customer_total_txns,
    avg(amount) AS customer_avg_amount,
    if(count(*) = 1, 1, if(min(amount) = max(amount), 0, stddev_samp(amount)))
        AS customer_std_amount,
    avg(hour(timestamp)) AS customer_avg_hour,
    coalesce(stddev_samp(hour(timestamp)), 1) AS customer_std_hour
FROM bank_transactions
GROUP BY customer_id
