-- Every change row's id beside a constant name.
SELECT id, 'Updated_Name' AS name FROM person_changes
