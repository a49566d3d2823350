-- Files, rows and bytes of each listed table.
SELECT schema_name, table_name, schema_name || '.' || table_name AS full_name,
    schema_name IN ('staging', 'production', 'monitoring') AS in_warehouse,
    count(*) AS n_files, coalesce(sum(row_count), 0)::BIGINT AS row_count, sum(size_bytes)::BIGINT AS size_bytes
FROM (SELECT DISTINCT * FROM table_files)
GROUP BY schema_name, table_name
