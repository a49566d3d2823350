SELECT dag_id, start_time::DATE AS run_date, count(*) AS n_runs,
    count(*) FILTER (state = 'success') AS n_success, count(*) FILTER (state = 'failed') AS n_failed,
    coalesce(round(((sum(duration_seconds) * 1000)::HUGEINT // count(duration_seconds)) * 0.001, 2), 0)::DECIMAL(10, 2)
        AS avg_duration,
    max(end_time) AS last_run
FROM job_runs
WHERE start_time IS NOT NULL
GROUP BY ALL
