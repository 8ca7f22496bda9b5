-- Registered tables the jobs may mutate: external, unpartitioned Parquet.
SELECT table_name, lower(format) = 'parquet' AND NOT is_partitioned AND NOT is_managed AS supported
FROM table_registry
