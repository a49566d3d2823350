SELECT count(*) AS total_runs, count(*) FILTER (state = 'success') AS successful,
    round((successful * 10000 // nullif(total_runs, 0)) * 0.01, 1)::DECIMAL(4, 1) AS success_rate,
    count(DISTINCT dag_id) AS active_dags
FROM job_runs
