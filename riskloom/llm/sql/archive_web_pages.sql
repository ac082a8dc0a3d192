-- Every page's payload, and whether its record holds it or revisits another.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS response_id FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < response_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', response_id, NULL) AS refers_to
FROM ranked
