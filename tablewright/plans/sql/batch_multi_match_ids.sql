-- (batch, id) pairs with two or more distinct valid change rows.
SELECT batch_id, id, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM person_changes)
WHERE id IS NOT NULL AND lower(trim(op)) IN ('update', 'upsert', 'insert', 'delete')
GROUP BY batch_id, id HAVING count(*) >= 2
