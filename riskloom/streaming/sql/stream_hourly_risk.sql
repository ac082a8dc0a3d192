-- Scored requests per hour and risk level.
SELECT date_trunc('hour', timestamp) AS hour_start,
    ${risk_level} AS risk_level,
    count(*) AS total,
    count(*) FILTER (probability >= 0.5) AS fraud_count,
    sum(amount) AS amount_sum
FROM (${scored_requests})
WHERE model_name = 'live'
GROUP BY ALL
