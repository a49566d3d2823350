SELECT schema_name, table_name,
    row_number() OVER (ORDER BY row_count DESC NULLS LAST, schema_name, table_name) AS place,
    row_count, table_size_bytes
FROM {{ newest_snapshots }}
