-- Column count after adding one column to people.
SELECT CAST(count(*) + 1 AS INTEGER) AS column_count FROM (DESCRIBE people)
