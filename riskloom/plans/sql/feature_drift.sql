-- Every feature's population stability index in every month, against the training rows.
WITH model_input AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM (${build_feature_table})
), cells AS MATERIALIZED (
    SELECT feature, round(value, 6) + 0 AS value,
        date_trunc('month', timestamp)::DATE AS month_start,
        transaction_id IN (
            SELECT transaction_id FROM (${time_ordered_split}) WHERE split = 'train'
        ) AS training
    FROM (${feature_values}) JOIN model_input USING (row_id)
), edges AS (
    SELECT feature,
        if(list_unique(sorted) <= 20, list_distinct(sorted), list_distinct(
            [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)]
        )) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE training GROUP BY ALL
    )
), counts AS MATERIALIZED (
    SELECT feature, month_start, coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) AS bin,
        count(*) AS all_rows,
        count(*) FILTER (training) AS training_rows
    FROM cells LEFT JOIN edges USING (feature)
    GROUP BY feature, month_start, bin
), shares AS (
    SELECT feature, month_start,
        sum(all_rows) OVER (PARTITION BY feature, month_start)::BIGINT AS row_count,
        sum(training_rows) OVER (PARTITION BY feature)::BIGINT AS train_count,
        greatest(all_rows / row_count, 0.0001) AS p,
        greatest(sum(training_rows) OVER (PARTITION BY feature, bin) / train_count, 0.0001) AS q
    FROM (SELECT DISTINCT feature, month_start FROM counts)
    JOIN (SELECT DISTINCT feature, bin FROM counts) USING (feature)
    LEFT JOIN counts USING (feature, month_start, bin)
)
SELECT feature, month_start, row_count, train_count,
    if(train_count > 0, sum((p - q) * ln(p / q)), NULL) AS psi
FROM shares
GROUP BY feature, month_start, row_count, train_count
