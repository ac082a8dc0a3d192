-- Transactions that do not open at the balance at which the one before closed.
SELECT transaction_id, customer_id,
    lag(transaction_id) OVER account AS previous_transaction_id,
    lag(balance_after) OVER account AS previous_balance_after,
    balance_before,
    balance_before - previous_balance_after AS gap
FROM (SELECT DISTINCT * FROM bank_transactions)
WINDOW account AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
QUALIFY abs(gap) > 0.005
