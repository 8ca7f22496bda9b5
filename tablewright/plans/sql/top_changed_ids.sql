-- The ten ids with the most distinct valid changes, ties to the smaller id.
WITH n AS (
  SELECT id, count(*) AS n_changes
  FROM (SELECT DISTINCT * FROM person_changes)
  WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
  GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, id) AS INTEGER) AS rank, id, n_changes
FROM n ORDER BY n_changes DESC, id LIMIT 10
