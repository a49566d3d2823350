SELECT scope, id,
    (row_number() OVER (PARTITION BY if(scope = 'job', dag_id, NULL) ORDER BY start_time DESC NULLS LAST, id))::INT
        AS place,
    dag_id, state, start_time, duration_seconds
FROM (SELECT *, unnest(['all', 'job']) AS scope FROM job_runs)
QUALIFY place <= 100
