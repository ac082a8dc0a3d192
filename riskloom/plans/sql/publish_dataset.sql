-- All transactions, numbered in time order.
SELECT row_number() OVER (ORDER BY timestamp, transaction_id) AS row_no, * FROM bank_transactions
