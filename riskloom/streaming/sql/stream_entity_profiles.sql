-- Customer and merchant profiles, with redelivered rows counted once.
SELECT entity_type, entity_key,
    count(*) AS txn_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(amount) AS avg_amount,
    if(count(*) = 1, 1, if(min(amount) = max(amount), 0, stddev_samp(amount))) AS std_amount
FROM (
    SELECT unnest(['customer', 'merchant']) AS entity_type,
        unnest([customer_id, merchant_name]) AS entity_key,
        amount, is_fraud
    FROM (SELECT DISTINCT * FROM bank_transactions)
)
WHERE entity_key IS NOT NULL
GROUP BY entity_type, entity_key
