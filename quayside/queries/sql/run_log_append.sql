SELECT * FROM job_runs WHERE recorded_at <= {{ as_of }} - INTERVAL 7 DAYS
UNION ALL
SELECT * REPLACE ({{ as_of }} AS recorded_at)
FROM job_runs
WHERE (recorded_at IS NULL OR recorded_at > {{ as_of }} - INTERVAL 7 DAYS)
    AND length(dag_id) <= 250 AND coalesce(length(run_id), 0) <= 250 AND coalesce(length(state), 0) <= 50
