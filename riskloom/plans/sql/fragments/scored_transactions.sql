-- Each row of the feature table with every saved model's probability.
WITH model_input AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM (${build_feature_table})
)
SELECT * FROM (${scored_rows})
