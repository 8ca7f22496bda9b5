-- Distinct change rows that happened before their batch's day (batch k starts 2026-01-01 UTC + k days).
WITH d AS (
  SELECT DISTINCT change_id, batch_id, id, changed_at,
         1767225600000000 + CAST(batch_id AS BIGINT) * 86400000000 - epoch_us(changed_at) AS gap_us
  FROM person_changes
)
SELECT change_id, batch_id, id, changed_at, CAST(floor(gap_us / 86400000000) AS INTEGER) AS days_late
FROM d WHERE gap_us > 0
