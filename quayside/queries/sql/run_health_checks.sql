SELECT 'dag_health_' || dag_id AS check_name, 'pipeline_runs' AS table_name,
    if(state = 'success', 'PASS', 'WARN') AS status, run_count || ' runs, avg ' || avg_duration || 's' AS message,
    {{ as_of }} AS checked_at
FROM {{ run_health }}
