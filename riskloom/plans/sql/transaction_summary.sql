-- Outcomes, the share of fraud and a balance check.
SELECT count(*) AS total,
    count(*) FILTER (status = 'SUCCESS') AS successful,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (NOT is_fraud) AS legitimate_count,
    100 * fraud_count / nullif(total, 0) AS fraud_pct,
    min(balance_after) AS min_balance_after,
    count(*) FILTER (balance_after < 0) AS negative_balances
FROM bank_transactions
