-- Per batch: distinct valid rows, those whose id is on no people row, and their distinct ids.
WITH v AS (
  SELECT DISTINCT * FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
),
m AS (SELECT v.*, EXISTS (SELECT 1 FROM people p WHERE p.id = v.id) AS matched FROM v)
SELECT batch_id, count(*) AS valid_rows,
       count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       count(DISTINCT id) FILTER (WHERE NOT matched) AS unmatched_ids
FROM m GROUP BY batch_id
