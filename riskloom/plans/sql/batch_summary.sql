-- The valid requests, and those of them that the live model flags.
SELECT count(*) AS total, count(*) FILTER (prediction = 'FRAUD') AS fraud_count
FROM (${score_requests})
