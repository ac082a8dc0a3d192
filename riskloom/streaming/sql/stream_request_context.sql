-- Every valid request's hints, from the same customer's requests up to it.
WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, request_id) AS place
    FROM (${valid_requests})
), pairs AS (
    SELECT own.request_id, own.customer_id, past.amount,
        own.place - past.place AS steps_back,
        date_diff('microsecond', past.received_at, own.received_at) AS age,
        own.merchant_name = past.merchant_name AS same_merchant,
        own.city = past.city AS same_city
    FROM arrivals AS own
    JOIN arrivals AS past ON own.customer_id = past.customer_id AND past.place <= own.place
)
SELECT request_id, customer_id,
    max(age) FILTER (steps_back = 1) // 1000000 AS time_since_last_txn,
    count(*) FILTER (age <= 86400e6) AS txn_count_24h,
    sum(amount) FILTER (age <= 86400e6) AS amount_sum_24h,
    NOT bool_or(same_merchant AND steps_back > 0) AS is_new_merchant,
    bool_or(NOT same_city AND steps_back = 1) AS is_new_city
FROM pairs
GROUP BY request_id, customer_id
