-- Rows that people holds more often after the changes of all sources but 'import' than after
-- all changes (each applied as in apply_change_batches), as many times as the difference.
WITH c AS (
  SELECT DISTINCT change_id, id, lower(trim(op)) AS op, name, age, changed_at, source
  FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
),
v AS (SELECT 'all' AS run, * FROM c UNION ALL SELECT 'rest', * FROM c WHERE source <> 'import'),
w AS (
  SELECT run, id, op, name, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run, id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v
  ) WHERE rn = 1
),
a AS (
  SELECT run, id, age FROM (
    SELECT *, row_number() OVER (PARTITION BY run, id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM v WHERE op <> 'delete' AND age IS NOT NULL
  ) WHERE rn = 1
),
p AS (SELECT r.run, people.* FROM people CROSS JOIN (VALUES ('all'), ('rest')) r(run)),
applied AS (
  SELECT p.run, p.id,
         CASE WHEN w.id IS NOT NULL THEN w.name ELSE p.name END AS name,
         CASE WHEN w.id IS NOT NULL AND a.age IS NOT NULL THEN a.age ELSE p.age END AS age,
         p.balance, p.tags, p.address,
         CASE WHEN w.id IS NOT NULL THEN w.changed_at ELSE p.updated_at END AS updated_at,
         p.note
  FROM p LEFT JOIN w ON p.id = w.id AND p.run = w.run LEFT JOIN a ON p.id = a.id AND p.run = a.run
  WHERE w.op IS NULL OR w.op <> 'delete'
  UNION ALL
  SELECT w.run, w.id, w.name, a.age, NULL, NULL, NULL, w.changed_at, NULL
  FROM w LEFT JOIN a ON w.id = a.id AND w.run = a.run
  WHERE w.op IN ('insert', 'upsert') AND NOT EXISTS (SELECT 1 FROM people p WHERE p.id = w.id)
)
SELECT * EXCLUDE (run) FROM applied WHERE run = 'rest'
EXCEPT ALL
SELECT * EXCLUDE (run) FROM applied WHERE run = 'all'
