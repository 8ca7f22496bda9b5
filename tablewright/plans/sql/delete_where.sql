-- people without rows whose age is below 0 or above 120; NULL ages stay.
SELECT * FROM people WHERE (age < 0 OR age > 120) IS NOT TRUE
