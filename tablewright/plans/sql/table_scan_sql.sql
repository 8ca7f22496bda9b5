-- id and name of every stored people row.
SELECT id, name FROM people
