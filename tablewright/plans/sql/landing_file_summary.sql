-- Per landing file: delivered lines, distinct lines, repeats, valid and quarantined lines, receive window.
WITH d AS (SELECT DISTINCT file_name, line_no, payload FROM landing_rows),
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
raw AS (
  SELECT file_name, count(*) AS lines, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM landing_rows GROUP BY file_name
),
checked AS (
  SELECT d.file_name, count(*) AS distinct_lines,
         count(*) FILTER (WHERE ok.line_no IS NOT NULL) AS valid_lines,
         count(*) FILTER (WHERE ok.line_no IS NULL) AS quarantined_lines
  FROM d LEFT JOIN ok ON d.file_name = ok.file_name AND d.line_no = ok.line_no
  GROUP BY d.file_name
)
SELECT raw.file_name, raw.lines, checked.distinct_lines, raw.lines - checked.distinct_lines AS repeated_lines,
       checked.valid_lines, checked.quarantined_lines, raw.first_received_at, raw.last_received_at
FROM raw JOIN checked USING (file_name)
