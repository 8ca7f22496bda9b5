-- people rows whose id lies in no applicable request's closed range.
SELECT * FROM people p
WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests r
  WHERE r.id_lo IS NOT NULL AND r.id_hi IS NOT NULL AND r.id_lo <= r.id_hi AND p.id BETWEEN r.id_lo AND r.id_hi
)
