-- delete_requests renamed by position.
SELECT request_id AS request, batch_id AS batch, id_lo AS low, id_hi AS high, requested_at AS at, reason AS why
FROM delete_requests
