-- Per id, the latest distinct valid change (changed_at, then change_id) and the number of such rows.
WITH v AS (
  SELECT DISTINCT change_id, batch_id, id, lower(trim(op)) AS op, name, age, changed_at, source
  FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_changes
  FROM v
)
SELECT id, change_id, batch_id, op, name, age, changed_at, source, n_changes FROM r WHERE rn = 1
