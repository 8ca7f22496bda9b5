-- people rows with ids in the closed range 1..500.
SELECT * FROM people WHERE id BETWEEN 1 AND 500
