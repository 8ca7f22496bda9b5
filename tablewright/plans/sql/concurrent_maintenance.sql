-- people with each name taken from the latest distinct valid update or upsert for its id,
-- without the rows whose id lies in an applicable delete request's closed range.
WITH v AS (
  SELECT DISTINCT change_id, id, name, changed_at FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert')
),
s AS (
  SELECT id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v
  ) WHERE rn = 1
)
SELECT p.id, CASE WHEN s.id IS NOT NULL THEN s.name ELSE p.name END AS name,
       p.age, p.balance, p.tags, p.address, p.updated_at, p.note
FROM people p LEFT JOIN s ON p.id = s.id
WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests r
  WHERE r.id_lo IS NOT NULL AND r.id_hi IS NOT NULL AND r.id_lo <= r.id_hi AND p.id BETWEEN r.id_lo AND r.id_hi
)
