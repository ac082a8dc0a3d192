-- Date parts and calendar flags of every transaction.
SELECT transaction_id,
    ${calendar_columns},
    epoch(date_trunc('second', timestamp))::BIGINT AS timestamp_epoch
FROM bank_transactions
