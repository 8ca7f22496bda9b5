-- Number of change rows, repeats included.
SELECT count(*) AS total FROM person_changes
