-- How far every feature's stand-in lies from its value on real history.
WITH served AS (
    WITH model_input AS (SELECT *, request_id AS row_id FROM (${request_features}))
    SELECT row_id, feature, value AS served_value FROM (${feature_values})
), history AS (
    WITH model_input AS (SELECT *, request_id AS row_id FROM (${history_request_features}))
    SELECT row_id, feature, value FROM (${feature_values})
)
SELECT feature,
    count(value) AS request_count,
    avg(served_value) AS mean_served,
    avg(value) AS mean_history,
    count(*) FILTER (abs(served_value - value) > 0.000001 * greatest(1, abs(value))) AS differing
FROM (${feature_order}) LEFT JOIN (served JOIN history USING (row_id, feature)) USING (feature)
GROUP BY feature
