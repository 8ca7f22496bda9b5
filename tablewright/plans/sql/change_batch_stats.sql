-- Per batch: volume, distinct rows and ids, repeats, late and invalid rows, most rows for one id.
WITH d AS (SELECT DISTINCT * FROM person_changes),
raw AS (SELECT batch_id, count(*) AS rows FROM person_changes GROUP BY batch_id),
dist AS (
  SELECT batch_id,
         count(*) AS distinct_rows,
         count(DISTINCT id) AS distinct_ids,
         count(*) FILTER (WHERE epoch_us(changed_at) < 1767225600000000 + CAST(batch_id AS BIGINT) * 86400000000) AS late_rows,
         count(*) FILTER (WHERE id IS NULL OR lower(trim(op)) NOT IN ('update', 'upsert', 'insert', 'delete')) AS invalid_rows
  FROM d GROUP BY batch_id
),
per_id AS (SELECT batch_id, id, count(*) AS n FROM d WHERE id IS NOT NULL GROUP BY batch_id, id),
top AS (SELECT batch_id, max(n) AS max_per_id FROM per_id GROUP BY batch_id)
SELECT raw.batch_id, raw.rows, dist.distinct_rows, dist.distinct_ids, raw.rows - dist.distinct_rows AS repeated_rows,
       dist.late_rows, dist.invalid_rows, top.max_per_id
FROM raw JOIN dist USING (batch_id) LEFT JOIN top USING (batch_id)
