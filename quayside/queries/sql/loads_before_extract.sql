WITH loads AS (
    SELECT id, dag_id[length('load_warehouse__') + 1:] AS site, start_time
    FROM job_runs
    WHERE starts_with(dag_id, 'load_warehouse__') AND start_time IS NOT NULL
)
SELECT *, (
    SELECT max(end_time) FROM job_runs
    WHERE dag_id = 'extract_rates__' || site AND state = 'success' AND end_time <= loads.start_time
) AS last_extract_end
FROM loads
WHERE last_extract_end IS NULL OR last_extract_end::DATE < start_time::DATE
