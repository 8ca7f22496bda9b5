-- Row and column counts of the seven workload tables.
SELECT 'people' AS table_name, (SELECT count(*) FROM people) AS total, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE people)) AS column_count
UNION ALL SELECT 'person_changes', (SELECT count(*) FROM person_changes), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE person_changes))
UNION ALL SELECT 'delete_requests', (SELECT count(*) FROM delete_requests), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE delete_requests))
UNION ALL SELECT 'landing_rows', (SELECT count(*) FROM landing_rows), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE landing_rows))
UNION ALL SELECT 'table_registry', (SELECT count(*) FROM table_registry), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE table_registry))
UNION ALL SELECT 'column_requests', (SELECT count(*) FROM column_requests), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE column_requests))
UNION ALL SELECT 'table_commits', (SELECT count(*) FROM table_commits), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE table_commits))
