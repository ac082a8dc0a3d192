-- Every scorer's precision-recall curve.
WITH cases AS (${judged_scores})
SELECT population AS scorer, point_no, probability AS threshold,
    caught + false_alarms AS flagged, caught / flagged AS precision, caught / all_fraud AS recall
FROM (${thresholds})
UNION ALL
SELECT DISTINCT population, 0, NULL, 0, 1, 0 FROM cases
