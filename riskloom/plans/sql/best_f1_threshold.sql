-- The threshold with the highest F1 for every scorer that has fraud.
WITH cases AS (${judged_scores})
SELECT DISTINCT ON (population)
    population AS scorer, probability AS threshold, caught + false_alarms AS flagged,
    caught / flagged AS precision, caught / all_fraud AS recall,
    2 * caught / (flagged + all_fraud) AS f1
FROM (${thresholds})
WHERE all_fraud > 0
ORDER BY population, f1 DESC, probability DESC
