-- The sizes of a stratified split, and the weight of fraud rows in each part.
WITH classes AS (
    SELECT label, count(is_fraud) AS size,
        floor(size / 5 + 0.5) AS test,
        floor((size - test) / 8 + 0.5) AS validation,
        size - test - validation AS train
    FROM (VALUES (true), (false)) AS labels (label) LEFT JOIN bank_transactions ON is_fraud = label
    GROUP BY label
)
SELECT split,
    sum(members)::BIGINT AS row_count,
    (sum(members) FILTER (label))::BIGINT AS fraud_count,
    if(split = 'train' AND fraud_count > 0, (row_count - fraud_count) / fraud_count, 1)
        AS fraud_weight
FROM (UNPIVOT classes ON train, validation, test INTO NAME split VALUE members)
GROUP BY split
