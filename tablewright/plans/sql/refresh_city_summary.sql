-- people per city after every batch: a person's age is that of the last update up to the batch that
-- names one, and a person is gone from the first batch on that asks for the id's deletion.
WITH batches AS (
  SELECT batch_id FROM person_changes UNION SELECT batch_id FROM delete_requests
),
u AS (
  SELECT DISTINCT change_id, batch_id, id, age, changed_at FROM person_changes
  WHERE id IS NOT NULL AND lower(trim(op)) = 'update'
),
winners AS (
  SELECT batch_id, id, age FROM u
  QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY changed_at DESC, change_id DESC) = 1
),
ages AS (
  SELECT id, age, batch_id AS since, lead(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS until
  FROM winners WHERE age IS NOT NULL
),
gone AS (
  SELECT i.id, min(r.batch_id) AS since FROM (SELECT DISTINCT id FROM people) i
  JOIN delete_requests r ON i.id BETWEEN r.id_lo AND r.id_hi GROUP BY i.id
)
SELECT b.batch_id, p.address.city AS city, count(*) AS persons,
       CAST(sum(p.balance) AS DECIMAL(22, 2)) AS total_balance, avg(coalesce(a.age, p.age)) AS mean_age
FROM people p CROSS JOIN batches b
LEFT JOIN gone g ON p.id = g.id
LEFT JOIN ages a ON p.id = a.id AND b.batch_id >= a.since AND (a.until IS NULL OR b.batch_id < a.until)
WHERE g.since IS NULL OR b.batch_id < g.since
GROUP BY b.batch_id, p.address.city
