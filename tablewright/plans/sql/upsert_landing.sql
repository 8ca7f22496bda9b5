-- people after upserting the winning valid landing record per id (latest updated_at, then
-- received_at, file_name, line_no): matched rows take its values and keep their note; the rest are inserted.
WITH d AS (SELECT DISTINCT file_name, line_no, payload, received_at FROM landing_rows),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS js FROM d),
t AS (
  SELECT *,
         json_type(js) AS t_root,
         json_type(js, '$.id') AS t_id,
         json_type(js, '$.age') AS t_age,
         json_type(js, '$.balance') AS t_balance,
         json_type(js, '$.tags') AS t_tags,
         json_type(js, '$.address') AS t_address,
         json_type(js, '$.updated_at') AS t_updated,
         js ->> '$.balance' AS balance_text,
         js ->> '$.updated_at' AS updated_text
  FROM j
),
ok AS (
  SELECT * FROM t
  WHERE t_root = 'OBJECT'
    AND t_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(js ->> '$.id' AS BIGINT) IS NOT NULL
    AND (t_age IS NULL OR t_age = 'NULL'
         OR (t_age IN ('BIGINT', 'UBIGINT') AND TRY_CAST(js ->> '$.age' AS INTEGER) IS NOT NULL))
    AND (t_balance IS NULL OR t_balance = 'NULL'
         OR (t_balance = 'VARCHAR'
             AND regexp_full_match(balance_text, '[+-]?[0-9]+(\.[0-9]+)?')
             AND TRY_CAST(balance_text AS DECIMAL(12, 2)) IS NOT NULL
             AND TRY_CAST(balance_text AS DECIMAL(38, 10)) = TRY_CAST(balance_text AS DECIMAL(12, 2))))
    AND (t_tags IS NULL OR t_tags = 'NULL'
         OR (t_tags = 'ARRAY'
             AND len(list_filter(json_extract(js, '$.tags[*]'), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0))
    AND (t_address IS NULL OR t_address IN ('NULL', 'OBJECT'))
    AND t_updated = 'VARCHAR'
    AND regexp_full_match(updated_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    AND try_strptime(updated_text, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
),
rec AS (
  SELECT CAST(js ->> '$.id' AS BIGINT) AS id, js ->> '$.name' AS name, CAST(js ->> '$.age' AS INTEGER) AS age,
         CAST(balance_text AS DECIMAL(12, 2)) AS balance, from_json(js -> '$.tags', '["VARCHAR"]') AS tags,
         from_json(js -> '$.address', '{"city": "VARCHAR", "postcode": "VARCHAR"}') AS address,
         to_timestamp(epoch(strptime(updated_text, '%Y-%m-%dT%H:%M:%SZ'))) AS updated_at,
         received_at, file_name, line_no
  FROM ok
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM rec
  ) WHERE rn = 1
)
SELECT p.id,
       CASE WHEN w.id IS NOT NULL THEN w.name ELSE p.name END AS name,
       CASE WHEN w.id IS NOT NULL THEN w.age ELSE p.age END AS age,
       CASE WHEN w.id IS NOT NULL THEN w.balance ELSE p.balance END AS balance,
       CASE WHEN w.id IS NOT NULL THEN w.tags ELSE p.tags END AS tags,
       CASE WHEN w.id IS NOT NULL THEN w.address ELSE p.address END AS address,
       CASE WHEN w.id IS NOT NULL THEN w.updated_at ELSE p.updated_at END AS updated_at,
       p.note
FROM people p LEFT JOIN win w ON p.id = w.id
UNION ALL
SELECT w.id, w.name, w.age, w.balance, w.tags, w.address, w.updated_at, NULL
FROM win w WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.id = w.id)
