-- Every category's prior risk beside its observed fraud.
WITH labelled AS (SELECT DISTINCT * FROM bank_transactions WHERE is_fraud IS NOT NULL)
SELECT merchant_category,
    ${category_risk} AS category_risk_score,
    count(*) AS txn_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / txn_count AS fraud_rate,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    fraud_rate / (SELECT nullif(avg(is_fraud::INT), 0) FROM labelled) AS lift
FROM labelled
GROUP BY merchant_category
