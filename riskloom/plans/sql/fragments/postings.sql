-- Each ledger entry once, with its place in its account, its signed amount and the opening balance.
SELECT transaction_id, customer_id, status, is_credit,
    row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, transaction_id) AS place,
    if(status = 'SUCCESS', if(is_credit, 1, -1), 0) * amount::VARCHAR::DECIMAL(18, 2) AS movement,
    coalesce(initial_balance, 0)::DECIMAL(18, 2) AS opening_balance
FROM (SELECT DISTINCT * FROM ledger_entries) LEFT JOIN bank_customers USING (customer_id)
