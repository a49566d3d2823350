WITH attempts AS (
    SELECT dag_id, start_time, arg_max(state, id) AS state
    FROM job_runs
    WHERE start_time IS NOT NULL AND state IN ('success', 'failed')
    GROUP BY dag_id, start_time
), numbered AS (
    SELECT *, count(*) FILTER (state = 'success') OVER history AS successes, lead(start_time) OVER history AS next_start
    FROM attempts
    WINDOW history AS (PARTITION BY dag_id ORDER BY start_time)
)
SELECT dag_id, min(start_time) AS first_failure, max(start_time) AS last_failure, count(*) AS n_failures,
    last(next_start ORDER BY start_time) AS recovered_at
FROM numbered
WHERE state = 'failed'
GROUP BY dag_id, successes
