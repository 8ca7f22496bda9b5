-- people after each batch in order merges its updates and then deletes its requests' ranges:
-- merges only update rows, so the result is the in-order merge minus every covered id.
WITH u AS (
  SELECT DISTINCT change_id, batch_id, id, name, age, changed_at FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) = 'update'
),
per_batch AS (
  SELECT batch_id, id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY changed_at DESC, change_id DESC) AS rn FROM u
  ) WHERE rn = 1
),
last_name AS (
  SELECT id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn FROM per_batch
  ) WHERE rn = 1
),
last_age AS (
  SELECT id, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn FROM per_batch WHERE age IS NOT NULL
  ) WHERE rn = 1
)
SELECT p.id, CASE WHEN n.id IS NOT NULL THEN n.name ELSE p.name END AS name,
       coalesce(a.age, p.age) AS age, p.balance, p.tags, p.address, p.updated_at, p.note
FROM people p LEFT JOIN last_name n ON p.id = n.id LEFT JOIN last_age a ON p.id = a.id
WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests r
  WHERE r.id_lo IS NOT NULL AND r.id_hi IS NOT NULL AND r.id_lo <= r.id_hi AND p.id BETWEEN r.id_lo AND r.id_hi
)
