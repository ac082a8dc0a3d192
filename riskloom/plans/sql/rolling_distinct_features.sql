-- The customer's merchants and cities in the week up to every transaction.
WITH source AS (SELECT * FROM bank_transactions)
SELECT transaction_id, customer_id, unique_merchants_7d, unique_cities_7d FROM (${described_rows})
