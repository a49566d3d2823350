-- The newest measurement of each table.
SELECT *
FROM table_stats
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY recorded_at DESC NULLS LAST, id DESC) = 1
