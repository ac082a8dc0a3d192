-- The requests that can be scored.
SELECT * FROM scoring_requests WHERE ${failed_fields} = ''
