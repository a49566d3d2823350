SELECT id, schema_name, table_name, recorded_at, lag(recorded_at) OVER history AS previous_at,
    row_count - lag(row_count) OVER history AS row_delta,
    table_size_bytes - lag(table_size_bytes) OVER history AS bytes_delta
FROM table_stats
WHERE recorded_at IS NOT NULL
WINDOW history AS (PARTITION BY schema_name, table_name ORDER BY recorded_at, id)
