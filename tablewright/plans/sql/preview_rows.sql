-- The 20 people rows with the smallest ids, NULL ids last.
SELECT * FROM people ORDER BY id NULLS LAST LIMIT 20
