-- The months in which a customer's regular income or loan instalment did not go through.
WITH covered AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(timestamp)), max(timestamp), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM bank_transactions
), months AS (
    SELECT customer_id, month_start
    FROM bank_customers
    JOIN covered ON account_created IS NULL OR date_trunc('month', account_created) <= month_start
), due AS (
    SELECT customer_id,
        CASE customer_type
            WHEN 'salaried' THEN 'SALARY' WHEN 'retired' THEN 'PENSION' ELSE 'PARENT_TRANSFER'
        END AS transaction_type,
        monthly_income AS due_amount
    FROM bank_customers
    WHERE customer_type IN ('salaried', 'retired', 'student')
    UNION ALL
    SELECT customer_id, 'EMI', emi_amount FROM bank_customers WHERE has_emi AND emi_amount > 0
)
SELECT customer_id, month_start, transaction_type, due_amount,
    count(transaction_id) > 0 AS attempted
FROM due
JOIN months USING (customer_id)
LEFT JOIN (SELECT *, date_trunc('month', timestamp)::DATE AS month_start FROM bank_transactions)
    USING (customer_id, month_start, transaction_type)
GROUP BY ALL
HAVING count(*) FILTER (status = 'SUCCESS') = 0
