-- One row per feature for each row_id in "model_input".
UNPIVOT (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE
    FROM (SELECT row_id, ${feature_names} FROM model_input)
)
ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE value
