WITH checks AS (FROM {{ run_health_checks }} UNION ALL FROM {{ table_size_checks }})
SELECT * FROM checks
UNION ALL
SELECT 'overall_pipeline_health', 'ALL', if(passed = total, 'PASS', 'WARN'),
    'Health check: ' || passed || '/' || total || ' passed', {{ as_of }}
FROM (SELECT count(*) FILTER (status = 'PASS') AS passed, count(*) AS total FROM checks)
