-- The outcomes in each of a scorer's risk levels.
SELECT *, fraud_count / row_count AS fraud_rate,
    fraud_count / nullif(sum(fraud_count) OVER (PARTITION BY scorer), 0) AS fraud_share
FROM (
    SELECT scorer, ${risk_level} AS risk_level,
        count(*) AS row_count,
        count(*) FILTER (is_fraud) AS fraud_count,
        avg(probability) AS mean_probability
    FROM (${judged_scores})
    GROUP BY ALL
)
