SELECT * FROM quality_checks WHERE status IN ('WARN', 'FAIL')
