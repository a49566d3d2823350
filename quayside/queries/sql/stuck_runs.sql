SELECT dag_id, run_id, start_time, max(recorded_at) AS last_heard
FROM job_runs AS attempt
WHERE state = 'running' AND start_time < {{ as_of }} - INTERVAL 1 HOUR AND NOT EXISTS (
    FROM job_runs AS other
    WHERE other.dag_id = attempt.dag_id AND (other.state IS DISTINCT FROM 'running' OR other.end_time IS NOT NULL)
        AND (other.start_time = attempt.start_time
            OR other.run_id = attempt.run_id
                AND coalesce(other.end_time, other.start_time, 'infinity') >= attempt.start_time)
)
GROUP BY dag_id, run_id, start_time
