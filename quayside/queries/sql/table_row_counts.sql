SELECT schema_name, table_name, row_count
FROM {{ warehouse_bootstrap }}
WHERE table_name NOT IN ('staged_users', 'staged_csv_rows')
