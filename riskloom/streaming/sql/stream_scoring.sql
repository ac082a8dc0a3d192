-- However requests arrive, they end up with the responses of the batch job.
SELECT * FROM (${score_requests})
