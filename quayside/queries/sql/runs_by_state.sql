SELECT dag_id, state, count(*) AS n
FROM job_runs
WHERE state IS NOT NULL
GROUP BY state, ROLLUP (dag_id)
