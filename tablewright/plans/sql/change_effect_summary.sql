-- Rows that applying every change batch would insert, delete, update or leave alone.
WITH v AS (
  SELECT DISTINCT change_id, id, lower(trim(op)) AS op, changed_at
  FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
),
w AS (
  SELECT id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v
  ) WHERE rn = 1
)
SELECT
  (SELECT count(*) FROM w WHERE op IN ('insert', 'upsert') AND NOT EXISTS (SELECT 1 FROM people p WHERE p.id = w.id)) AS inserted,
  (SELECT count(*) FROM people p JOIN w ON p.id = w.id WHERE w.op = 'delete') AS deleted,
  (SELECT count(*) FROM people p JOIN w ON p.id = w.id WHERE w.op <> 'delete') AS updated,
  (SELECT count(*) FROM people p WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = p.id)) AS unchanged
