-- The failed fields of every request.
SELECT request_id, failed_fields = '' AS is_valid, failed_fields
FROM (SELECT request_id, ${failed_fields} AS failed_fields FROM scoring_requests)
