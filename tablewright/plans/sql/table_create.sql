-- The stored copy of person_changes equals the input, repeats kept.
SELECT * FROM person_changes
