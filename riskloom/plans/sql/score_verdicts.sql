-- The response fields of every logged probability.
SELECT score_id, transaction_id, ${verdict_columns} FROM score_log WHERE probability IS NOT NULL
