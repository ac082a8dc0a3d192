-- Every scorer's confusion matrix and its ratios.
WITH cases AS (${judged_scores})
SELECT population AS scorer, true_negatives, false_positives, false_negatives, true_positives,
    accuracy, precision, recall, f1
FROM (${quality})
