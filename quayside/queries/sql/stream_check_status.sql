SELECT check_name, table_name, status, message, checked_at, count(*) OVER results AS n_results,
    count(*) FILTER (status <> 'PASS') OVER results AS n_bad,
    max(checked_at) FILTER (status = 'PASS') OVER results AS last_pass_at
FROM quality_checks
WINDOW results AS (PARTITION BY check_name, table_name)
QUALIFY row_number() OVER (results ORDER BY checked_at DESC NULLS LAST, id DESC) = 1
