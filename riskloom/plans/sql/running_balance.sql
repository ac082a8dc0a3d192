-- The balance around every ledger entry, without a funds check.
SELECT transaction_id, customer_id,
    (balance - movement)::DECIMAL(18, 2) AS balance_before,
    balance::DECIMAL(18, 2) AS balance_after
FROM (
    SELECT *,
        opening_balance + sum(movement) OVER (PARTITION BY customer_id ORDER BY place) AS balance
    FROM (${postings})
)
