SELECT 'staging' AS schema_name, 'staged_rates' AS table_name,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM staged_rates
UNION ALL SELECT 'staging', 'staged_indicators', count(*), min(id), max(id) FROM staged_indicators
UNION ALL SELECT 'staging', 'staged_users', 0, NULL, NULL
UNION ALL SELECT 'staging', 'staged_csv_rows', 0, NULL, NULL
UNION ALL SELECT 'production', 'prod_rates', count(*), min(id), max(id) FROM prod_rates
UNION ALL SELECT 'production', 'prod_indicators', count(*), min(id), max(id) FROM prod_indicators
UNION ALL SELECT 'production', 'prod_metrics', count(*), min(id), max(id) FROM prod_metrics
UNION ALL SELECT 'monitoring', 'job_runs', count(*), min(id), max(id) FROM job_runs
UNION ALL SELECT 'monitoring', 'table_stats', count(*), min(id), max(id) FROM table_stats
UNION ALL SELECT 'monitoring', 'quality_checks', count(*), min(id), max(id) FROM quality_checks
