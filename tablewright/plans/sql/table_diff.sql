-- Rows whose number of copies differs between people and people after applying every change batch.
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
),
after AS (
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
),
l AS (SELECT id, name, age, balance, tags, address, updated_at, note, count(*) AS n FROM people GROUP BY ALL),
r AS (SELECT id, name, age, balance, tags, address, updated_at, note, count(*) AS n FROM after GROUP BY ALL)
SELECT coalesce(l.id, r.id) AS id, coalesce(l.name, r.name) AS name, coalesce(l.age, r.age) AS age,
       coalesce(l.balance, r.balance) AS balance, coalesce(l.tags, r.tags) AS tags,
       coalesce(l.address, r.address) AS address, coalesce(l.updated_at, r.updated_at) AS updated_at,
       coalesce(l.note, r.note) AS note,
       CASE WHEN coalesce(l.n, 0) > coalesce(r.n, 0) THEN 'left' ELSE 'right' END AS side,
       CAST(abs(coalesce(l.n, 0) - coalesce(r.n, 0)) AS BIGINT) AS copies
FROM l FULL OUTER JOIN r
  ON l.id IS NOT DISTINCT FROM r.id AND l.name IS NOT DISTINCT FROM r.name AND l.age IS NOT DISTINCT FROM r.age
 AND l.balance IS NOT DISTINCT FROM r.balance AND l.tags IS NOT DISTINCT FROM r.tags
 AND l.address IS NOT DISTINCT FROM r.address AND l.updated_at IS NOT DISTINCT FROM r.updated_at
 AND l.note IS NOT DISTINCT FROM r.note
WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)
