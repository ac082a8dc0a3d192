-- The integer codes of every transaction.
SELECT transaction_id, ${encoded_columns} FROM bank_transactions
