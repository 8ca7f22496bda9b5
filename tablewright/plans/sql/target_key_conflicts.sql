-- Ids on two or more people rows, and the NULL id when present.
SELECT id, count(*) AS rows FROM people GROUP BY id HAVING id IS NULL OR count(*) >= 2
