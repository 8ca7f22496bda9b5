-- people with an all-NULL string column appended.
SELECT *, CAST(NULL AS VARCHAR) AS new_column FROM people
