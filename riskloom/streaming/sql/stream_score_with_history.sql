-- However requests arrive, they end up with their verdicts on real history.
SELECT * EXCLUDE (prediction_without_history) FROM (${score_with_history})
