SELECT dag_id, run_id, count(*) AS n_records, count(DISTINCT start_time) AS n_attempts,
    min(start_time) AS first_start, max(end_time) AS last_end,
    last(state ORDER BY start_time NULLS FIRST, end_time NULLS FIRST, id) AS final_state,
    coalesce(final_state = 'success' AND bool_or(state = 'failed'), false) AS recovered
FROM job_runs
WHERE run_id IS NOT NULL
GROUP BY dag_id, run_id
