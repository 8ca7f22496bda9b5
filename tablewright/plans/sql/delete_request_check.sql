-- Per request: why it cannot apply, or 'ok' and the people rows its closed range covers.
SELECT r.request_id,
       CASE WHEN r.id_lo IS NULL OR r.id_hi IS NULL THEN 'null_bound'
            WHEN r.id_lo > r.id_hi THEN 'empty_range' ELSE 'ok' END AS status,
       (SELECT count(*) FROM people p WHERE p.id BETWEEN r.id_lo AND r.id_hi) AS covered_rows
FROM delete_requests r
