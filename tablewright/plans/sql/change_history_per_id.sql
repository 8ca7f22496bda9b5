-- Every distinct valid change, numbered per id in time order, with the op that won.
WITH v AS (
  SELECT DISTINCT change_id, batch_id, id, lower(trim(op, ' ')) AS op, name, age, changed_at, source
  FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op, ' ')) IN ('update', 'upsert', 'insert', 'delete')
),
w AS (
  SELECT *, row_number() OVER t AS seq, last_value(op) OVER whole AS winning_op,
         max(CASE WHEN op <> 'delete' AND age IS NOT NULL THEN row(changed_at, change_id) END) OVER (PARTITION BY id) AS age_from
  FROM v
  WINDOW t AS (PARTITION BY id ORDER BY changed_at, change_id),
         whole AS (PARTITION BY id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT id, CAST(seq AS INTEGER) AS seq, change_id, batch_id, changed_at, source, op, name, age, winning_op,
       winning_op <> 'delete' AND coalesce(row(changed_at, change_id) = age_from, false) AS gives_age
FROM w
