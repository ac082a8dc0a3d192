-- The features of every valid request, by the conventions of training.
WITH requests AS (SELECT *, request_id AS row_id, true AS aligned FROM (${valid_requests}))
SELECT row_id AS request_id, ${feature_names} FROM (${stand_in_rows})
