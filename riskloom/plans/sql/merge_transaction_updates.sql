-- The latest version of every transaction.
SELECT * EXCLUDE (update_id, received_at),
    if(transaction_id IN (SELECT transaction_id FROM bank_transactions), 'updated', 'inserted')
        AS change_kind
FROM transaction_updates
QUALIFY
    row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, update_id DESC) = 1
UNION ALL
SELECT DISTINCT *, 'unchanged'
FROM bank_transactions ANTI JOIN transaction_updates USING (transaction_id)
