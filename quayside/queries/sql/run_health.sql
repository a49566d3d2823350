SELECT dag_id, state, count(*) AS run_count,
    coalesce(round(((sum(duration_seconds) * 1000)::HUGEINT // count(duration_seconds)) * 0.001, 2), 0)::DECIMAL(10, 2)
        AS avg_duration,
    max(end_time) AS last_run
FROM job_runs
WHERE recorded_at > {{ as_of }} - INTERVAL 7 DAYS
GROUP BY ALL
