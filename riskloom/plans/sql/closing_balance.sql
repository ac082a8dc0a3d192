-- Every customer's balance after their successful ledger entries.
SELECT customer_id,
    coalesce(initial_balance, 0)::DECIMAL(18, 2) AS opening_balance,
    count(movement) AS posted_count,
    (coalesce(initial_balance, 0) + coalesce(sum(movement), 0))::DECIMAL(18, 2) AS final_balance
FROM bank_customers
LEFT JOIN (SELECT customer_id, movement FROM (${postings}) WHERE status = 'SUCCESS')
    USING (customer_id)
GROUP BY customer_id, initial_balance
