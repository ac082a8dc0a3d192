-- Each day's ten riskiest transactions under the live model.
WITH risks AS (
    SELECT timestamp::DATE AS txn_date, transaction_id, customer_id, amount,
        max(probability) AS probability
    FROM (${scored_transactions})
    WHERE model_name = 'live'
    GROUP BY ALL
)
SELECT txn_date,
    row_number() OVER (PARTITION BY txn_date ORDER BY probability DESC, transaction_id)::INT
        AS queue_rank,
    transaction_id, customer_id, customer_type, amount, probability
FROM risks LEFT JOIN bank_customers USING (customer_id)
QUALIFY queue_rank <= 10
