-- Three identifiers, the 42 model features and the label of every transaction.
WITH source AS (SELECT * FROM bank_transactions)
SELECT * FROM (${feature_rows})
