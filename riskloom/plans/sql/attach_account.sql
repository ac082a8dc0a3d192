-- Every transaction with its customer's record, where there is one.
SELECT transaction_id, payments.customer_id, amount,
    accounts.customer_id IS NOT NULL AS has_account,
    customer_type, accounts.city AS home_city, city_tier, monthly_income, initial_balance
FROM bank_transactions AS payments
LEFT JOIN bank_customers AS accounts ON payments.customer_id = accounts.customer_id
