-- The balance around every ledger entry, declining the debits that it cannot cover.
WITH RECURSIVE postings AS MATERIALIZED (${postings}), balances AS (
    SELECT customer_id, place, opening_balance AS balance FROM postings WHERE place = 1
    UNION ALL
    SELECT customer_id, place + 1,
        if(NOT is_credit AND balance < -movement, balance, balance + movement)::DECIMAL(18, 2)
    FROM balances JOIN postings USING (customer_id, place)
)
SELECT transaction_id, customer_id,
    coalesce(status = 'SUCCESS' AND NOT is_credit AND balance < -movement, false) AS declined,
    if(declined, 'FAILED', status) AS status,
    balance AS balance_before,
    if(declined, balance, balance + movement)::DECIMAL(18, 2) AS balance_after
FROM postings JOIN balances USING (customer_id, place)
