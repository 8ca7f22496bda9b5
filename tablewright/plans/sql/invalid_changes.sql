-- Distinct change rows with no id or an unknown operation.
SELECT change_id, batch_id, id, op, CASE WHEN id IS NULL THEN 'null_id' ELSE 'bad_op' END AS reason
FROM (SELECT DISTINCT * FROM person_changes)
WHERE id IS NULL OR lower(trim(op)) NOT IN ('update', 'upsert', 'insert', 'delete')
