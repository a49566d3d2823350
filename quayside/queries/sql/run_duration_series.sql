SELECT dag_id, (row_number() OVER (PARTITION BY dag_id ORDER BY start_time DESC, id))::INT AS place,
    strftime(start_time, '%m/%d %H:%M') AS label, duration_seconds
FROM job_runs
WHERE start_time IS NOT NULL
QUALIFY place <= 30
