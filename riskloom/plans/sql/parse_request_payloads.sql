-- The typed requests in every JSON body.
WITH lists AS (
    SELECT payload_id,
        CASE
            WHEN kind = 'single' AND json_type(document) = 'OBJECT' THEN [document]
            WHEN kind = 'batch' AND json_type(document -> 'transactions') = 'ARRAY'
                THEN json_extract(document, '$.transactions[*]')
        END AS items
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM request_payloads)
), items AS (
    SELECT payload_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
    FROM lists
    UNION ALL
    SELECT payload_id, 0, NULL FROM lists WHERE items IS NULL
), cells AS (
    SELECT payload_id, item_no, name,
        item ->> name AS spelling,
        if(json_type(item -> name) = 'VARCHAR', spelling, NULL) AS text,
        if(spelling SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
           TRY_CAST(spelling AS DOUBLE), NULL) AS number,
        if(number = floor(number), number, NULL) AS whole,
        CASE spelling WHEN 'true' THEN true WHEN 'false' THEN false END AS truth,
        TRY_CAST(regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?$',
            1
        ) AS TIMESTAMP) AS moment
    FROM (SELECT *, unnest(list_append(json_keys(item), 'none')) AS name FROM items)
), requests AS (
    SELECT payload_id, item_no,
        max(text) FILTER (name = 'transaction_id') AS transaction_id,
        max(text) FILTER (name = 'customer_id') AS customer_id,
        max(number) FILTER (name = 'amount') AS amount,
        max(text) FILTER (name = 'transaction_type') AS transaction_type,
        max(text) FILTER (name = 'merchant_name') AS merchant_name,
        max(text) FILTER (name = 'merchant_category') AS merchant_category,
        max(text) FILTER (name = 'city') AS city,
        max(moment) FILTER (name = 'timestamp') AS timestamp,
        max(number) FILTER (name = 'balance_before') AS balance_before,
        max(text) FILTER (name = 'device_id') AS device_id,
        max(TRY_CAST(whole AS INT)) FILTER (name = 'hour_of_day') AS hour_of_day,
        max(number) FILTER (name = 'time_since_last_txn') AS time_since_last_txn,
        max(TRY_CAST(whole AS BIGINT)) FILTER (name = 'txn_count_24h') AS txn_count_24h,
        max(number) FILTER (name = 'amount_sum_24h') AS amount_sum_24h,
        max(truth) FILTER (name = 'is_new_merchant') AS is_new_merchant,
        max(truth) FILTER (name = 'is_new_city') AS is_new_city,
        count(spelling) FILTER (name IN (
            'hour_of_day', 'time_since_last_txn', 'txn_count_24h', 'amount_sum_24h',
            'is_new_merchant', 'is_new_city'
        )) AS hints_given
    FROM cells
    GROUP BY payload_id, item_no
)
SELECT * EXCLUDE (hints_given),
    ${failed_fields} = '' AND hints_given = list_count([
        hour_of_day, time_since_last_txn, txn_count_24h, amount_sum_24h,
        is_new_merchant::INT, is_new_city::INT
    ]) AS is_valid
FROM requests
