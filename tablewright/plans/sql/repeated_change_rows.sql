-- Change messages delivered more than once.
SELECT change_id, count(*) AS copies FROM person_changes GROUP BY change_id HAVING count(*) > 1
