-- Every scorer's ROC curve.
WITH cases AS (${judged_scores}), points AS (${thresholds})
SELECT population AS scorer, point_no, probability AS threshold,
    caught AS true_positives, false_alarms AS false_positives,
    caught / all_fraud AS tpr, false_alarms / all_legitimate AS fpr
FROM points
UNION ALL
SELECT population, 0, NULL, 0, 0, 0 / all_fraud, 0 / all_legitimate FROM points WHERE point_no = 1
