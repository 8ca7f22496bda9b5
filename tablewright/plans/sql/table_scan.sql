-- The stored copy of people equals the input.
SELECT * FROM people
