-- The labelled transactions divided by time.
SELECT transaction_id, timestamp, is_fraud,
    CASE
        WHEN row_number() OVER by_time <= count(*) OVER () * 7 // 10 THEN 'train'
        WHEN row_number() OVER by_time <= count(*) OVER () * 8 // 10 THEN 'validation'
        ELSE 'test'
    END AS split
FROM (SELECT DISTINCT * FROM bank_transactions WHERE is_fraud IS NOT NULL)
WINDOW by_time AS (ORDER BY timestamp, transaction_id)
