-- Every scorer's quality by month and customer type.
WITH cases AS (
    SELECT probability, is_fraud,
        struct_pack(scorer, month_start := date_trunc('month', scored_at)::DATE, customer_type)
            AS population
    FROM (${judged_scores})
    LEFT JOIN (SELECT DISTINCT transaction_id, customer_id FROM bank_transactions)
        USING (transaction_id)
    LEFT JOIN bank_customers USING (customer_id)
)
SELECT population.*, row_count, fraud_count, precision, recall, roc_auc, pr_auc FROM (${quality})
