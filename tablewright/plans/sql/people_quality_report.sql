-- People rows failing each data-quality check.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE id IS NULL) AS null_id,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM people WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS repeated_id,
    count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE regexp_full_match(name, '[ \t\n\r\f]*')) AS blank_name,
    count(*) FILTER (WHERE NOT regexp_full_match(name, '[ \t\n\r\f]*') AND regexp_matches(name, '^[ \t\n\r\f]|[ \t\n\r\f]$')) AS padded_name,
    count(*) FILTER (WHERE age IS NULL) AS null_age,
    count(*) FILTER (WHERE age < 0 OR age > 120) AS age_out_of_range,
    count(*) FILTER (WHERE len(tags) = 0) AS empty_tags,
    count(*) FILTER (WHERE len(list_distinct(tags)) < len(list_filter(tags, lambda t: t IS NOT NULL))) AS repeated_tag,
    count(*) FILTER (WHERE address IS NULL) AS null_address
  FROM people
)
SELECT 'null_id' AS "check", 'id is NULL' AS description, null_id AS failing_rows FROM c
UNION ALL SELECT 'repeated_id', 'id is shared with another row', CAST(repeated_id AS BIGINT) FROM c
UNION ALL SELECT 'null_name', 'name is NULL', null_name FROM c
UNION ALL SELECT 'blank_name', 'name is empty or white space only', blank_name FROM c
UNION ALL SELECT 'padded_name', 'name starts or ends with white space', padded_name FROM c
UNION ALL SELECT 'null_age', 'age is NULL', null_age FROM c
UNION ALL SELECT 'age_out_of_range', 'age below 0 or above 120', age_out_of_range FROM c
UNION ALL SELECT 'empty_tags', 'tags is an empty list', empty_tags FROM c
UNION ALL SELECT 'repeated_tag', 'tags holds the same non-NULL text twice', repeated_tag FROM c
UNION ALL SELECT 'null_address', 'address is NULL', null_address FROM c
