-- Per id the longest periods with one name and age, by the changes known at each instant.
WITH v AS (
  SELECT DISTINCT change_id, id, lower(trim(op, ' ')) AS op, name, age, changed_at
  FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op, ' ')) IN ('update', 'upsert', 'insert', 'delete')
),
s AS (
  SELECT id, changed_at, op <> 'delete' AS alive, name,
         last_value(CASE WHEN op <> 'delete' THEN age END IGNORE NULLS) OVER (
           PARTITION BY id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS age,
         row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) AS back
  FROM v
),
i AS (SELECT id, changed_at, alive, CASE WHEN alive THEN name END AS name, CASE WHEN alive THEN age END AS age FROM s WHERE back = 1),
p AS (
  SELECT *, lag(alive, 1, false) OVER t AS alive_before, lag(name) OVER t AS name_before, lag(age) OVER t AS age_before
  FROM i WINDOW t AS (PARTITION BY id ORDER BY changed_at)
),
turns AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to FROM p
  WHERE alive IS DISTINCT FROM alive_before OR name IS DISTINCT FROM name_before OR age IS DISTINCT FROM age_before
)
SELECT id, changed_at AS valid_from, valid_to, name, age FROM turns WHERE alive
