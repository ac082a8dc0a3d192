-- Where every saved model would stop after thirty rounds without a lower loss.
WITH losses AS (
    SELECT model_name, round_no, ${log_loss} AS loss FROM (${staged_scores}) GROUP BY ALL
), progress AS (
    SELECT model_name,
        max(round_no) OVER (PARTITION BY model_name) AS total_rounds,
        arg_min(round_no, (loss, round_no)) OVER so_far AS best_round,
        round_no AS stopped_round,
        min(loss) OVER so_far AS best_log_loss
    FROM losses
    WINDOW so_far AS (PARTITION BY model_name ORDER BY round_no)
), stops AS (
    SELECT DISTINCT ON (model_name) *
    FROM progress
    WHERE stopped_round IN (best_round + 30, total_rounds)
    ORDER BY model_name, stopped_round
)
SELECT * FROM stops
UNION ALL
SELECT model_name, max(tree_no), NULL, max(tree_no), NULL
FROM model_nodes ANTI JOIN stops USING (model_name)
GROUP BY model_name
