SELECT (row_number() OVER (ORDER BY checked_at DESC NULLS LAST, id))::INT AS place, *
FROM quality_checks
QUALIFY place <= 10
