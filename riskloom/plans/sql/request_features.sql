-- The features of every valid request, with stand-ins for its history.
WITH requests AS (SELECT *, request_id AS row_id, false AS aligned FROM (${valid_requests}))
SELECT row_id AS request_id, ${feature_names} FROM (${stand_in_rows})
