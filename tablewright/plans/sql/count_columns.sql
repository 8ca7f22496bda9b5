-- Top-level columns of landing_rows.
SELECT CAST(count(*) AS INTEGER) AS column_count FROM (DESCRIBE landing_rows)
