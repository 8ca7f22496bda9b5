-- Rows left after deleting ids 1..500.
SELECT count(*) AS total FROM people WHERE (id BETWEEN 1 AND 500) IS NOT TRUE
