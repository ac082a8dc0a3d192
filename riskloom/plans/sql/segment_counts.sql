-- Customers per type and in total.
SELECT grouping(customer_type) = 1 AS is_total, customer_type, count(*) AS customer_count
FROM bank_customers
GROUP BY ROLLUP (customer_type)
