-- The words of every document that lie in a window of a benchmark item, found by a plain join.
WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS width,
            unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place
        FROM texts
        WHERE item_id IS NOT NULL AND len(words) > 0
    )
), passages AS (
    SELECT doc_id, place, array_to_string(onward[1:width], ' ') AS passage, width
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
            unnest([words[at_word:at_word + 9] FOR at_word IN generate_series(1, len(words))]) AS onward
        FROM texts
        WHERE doc_id IS NOT NULL
    )
    JOIN (SELECT DISTINCT width FROM windows) ON width <= len(onward)
), hits AS (
    SELECT doc_id,
        count(DISTINCT word_no) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
        FROM passages JOIN windows USING (passage, width)
    )
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
