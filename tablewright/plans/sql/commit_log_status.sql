-- Per batch 0..59: distinct merge log rows, the status of the last one, and whether one committed.
WITH m AS (SELECT DISTINCT * FROM table_commits WHERE operation = 'merge'),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, commit_id DESC) AS rn FROM m),
b AS (SELECT CAST(i AS INTEGER) AS batch_id FROM range(0, 60) t(i))
SELECT b.batch_id,
       (SELECT count(*) FROM m WHERE m.batch_id = b.batch_id) AS attempts,
       (SELECT status FROM r WHERE r.batch_id = b.batch_id AND rn = 1) AS last_status,
       EXISTS (SELECT 1 FROM m WHERE m.batch_id = b.batch_id AND status = 'committed') AS done
FROM b
