-- 'Name_' followed by the id's decimal digits; NULL stays NULL.
SELECT id, 'Name_' || CAST(id AS VARCHAR) AS name FROM people
