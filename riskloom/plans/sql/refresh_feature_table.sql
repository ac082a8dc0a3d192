-- The feature table of the merged transactions.
WITH source AS MATERIALIZED (${merge_transaction_updates})
SELECT * FROM (${feature_rows})
