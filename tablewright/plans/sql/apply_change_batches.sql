-- people after applying every change batch: per id the latest distinct valid change
-- (changed_at, then change_id) deletes, updates or inserts; age comes from the latest
-- non-delete change with an age.
WITH v AS (
  SELECT DISTINCT change_id, id, lower(trim(op)) AS op, name, age, changed_at
  FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
),
w AS (
  SELECT id, op, name, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v
  ) WHERE rn = 1
),
a AS (
  SELECT id, age FROM (
    SELECT id, age, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM v WHERE op <> 'delete' AND age IS NOT NULL
  ) WHERE rn = 1
)
SELECT p.id,
       CASE WHEN w.id IS NOT NULL THEN w.name ELSE p.name END AS name,
       CASE WHEN w.id IS NOT NULL AND a.age IS NOT NULL THEN a.age ELSE p.age END AS age,
       p.balance, p.tags, p.address,
       CASE WHEN w.id IS NOT NULL THEN w.changed_at ELSE p.updated_at END AS updated_at,
       p.note
FROM people p LEFT JOIN w ON p.id = w.id LEFT JOIN a ON p.id = a.id
WHERE w.op IS NULL OR w.op <> 'delete'
UNION ALL
SELECT w.id, w.name, a.age, NULL, NULL, NULL, w.changed_at, NULL
FROM w LEFT JOIN a ON w.id = a.id
WHERE w.op IN ('insert', 'upsert') AND NOT EXISTS (SELECT 1 FROM people p WHERE p.id = w.id)
