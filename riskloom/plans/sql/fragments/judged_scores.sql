-- Logged scores with a known outcome; each scorer is one population.
SELECT *, scorer AS population FROM score_log WHERE probability IS NOT NULL AND is_fraud IS NOT NULL
