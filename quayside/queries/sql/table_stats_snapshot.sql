SELECT * EXCLUDE (id), false AS is_new FROM table_stats
UNION ALL
SELECT schema_name, table_name, row_count, size_bytes, {{ as_of }}, true FROM {{ listed_tables }} WHERE in_warehouse
