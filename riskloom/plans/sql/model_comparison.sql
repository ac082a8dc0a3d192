-- How requests would move between risk levels under the candidate model.
WITH scored AS MATERIALIZED (
    SELECT request_id, model_name, amount, probability >= 0.5 AS flagged, ${risk_level} AS level
    FROM (${scored_requests})
)
SELECT live.level AS live_level, candidate.level AS candidate_level,
    count(*) AS request_count,
    sum(live.amount) AS amount_sum,
    count(*) FILTER (candidate.flagged AND NOT live.flagged) AS newly_flagged,
    count(*) FILTER (live.flagged AND NOT candidate.flagged) AS no_longer_flagged
FROM scored AS live JOIN scored AS candidate USING (request_id)
WHERE live.model_name = 'live' AND candidate.model_name = 'candidate'
GROUP BY ALL
