SELECT dag_id, count(*) AS n_runs, max(start_time) AS last_start,
    round(((sum(duration_seconds) * 100)::HUGEINT // count(duration_seconds)) * 0.01, 1)::DECIMAL(10, 1)
        AS avg_duration,
    round((count(*) FILTER (state = 'success') * 1000 // n_runs) * 0.1)::INT AS success_pct,
    count(*) FILTER (state = 'success') > 0.9 * n_runs AS is_healthy
FROM job_runs
GROUP BY dag_id
