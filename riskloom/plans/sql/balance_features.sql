-- What every transaction did to its balance.
SELECT transaction_id, ${balance_columns} FROM bank_transactions
