WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'PASS') OVER history AS passes, lead(checked_at) OVER history AS next_at
    FROM quality_checks
    WHERE checked_at IS NOT NULL
    WINDOW history AS (PARTITION BY check_name, table_name ORDER BY checked_at, id)
)
SELECT first(id ORDER BY checked_at, id) AS first_id, check_name, table_name, min(checked_at) AS opened_at,
    count(*) AS n_results, count(*) FILTER (status = 'FAIL') AS n_fail,
    last(next_at ORDER BY checked_at, id) AS resolved_at
FROM numbered
WHERE status <> 'PASS'
GROUP BY check_name, table_name, passes
