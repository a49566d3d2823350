SELECT check_name, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_bad
FROM quality_checks
WHERE status <> 'PASS'
GROUP BY check_name
QUALIFY approx_count >= 0.01 * total_bad
