SELECT 'table_size_' || full_name AS check_name, full_name AS table_name,
    if(size_bytes < 1000000000, 'PASS', 'WARN') AS status, 'Size: ' || size_pretty AS message, {{ as_of }} AS checked_at
FROM {{ table_sizes }}
WHERE full_name <> 'ALL'
