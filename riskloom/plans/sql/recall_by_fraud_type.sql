-- The fraud of each type that every scorer caught and missed.
SELECT scorer, fraud_type,
    count(*) AS fraud_count,
    count(*) FILTER (probability >= 0.5) AS caught,
    caught / fraud_count AS recall,
    coalesce(sum(amount) FILTER (probability < 0.5), 0) AS missed_amount
FROM (${judged_scores})
LEFT JOIN (SELECT DISTINCT transaction_id, fraud_type, amount FROM bank_transactions)
    USING (transaction_id)
WHERE is_fraud
GROUP BY scorer, fraud_type
