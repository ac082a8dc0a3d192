-- Every scorer's ROC AUC, average precision and log loss.
WITH cases AS (${judged_scores})
SELECT population AS scorer, row_count, fraud_count, roc_auc, pr_auc, log_loss FROM (${quality})
