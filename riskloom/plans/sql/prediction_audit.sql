-- The live model's verdict on the first five rows of each class.
WITH checked AS (
    SELECT transaction_id, txn_sequence, probability,
        ${prediction} AS prediction,
        is_fraud AS actual,
        (probability >= 0.5) = is_fraud AS correct,
        amount, amount_zscore, txn_count_24h, is_city_change, is_night, hour_of_day
    FROM (${scored_transactions})
    WHERE model_name = 'live' AND is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_fraud ORDER BY transaction_id, txn_sequence) <= 5
)
SELECT *, count(*) OVER () AS tested, avg(correct::INT) OVER () AS share_correct FROM checked
