-- Row and column counts of the stored people table.
SELECT count(*) AS total, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE people)) AS column_count FROM people
