-- The risk level of probability.
CASE
    WHEN probability < 0.1 THEN 'LOW'
    WHEN probability < 0.3 THEN 'MEDIUM'
    WHEN probability < 0.7 THEN 'HIGH'
    ELSE 'CRITICAL'
END
