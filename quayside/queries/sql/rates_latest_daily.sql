SELECT * EXCLUDE (id)
FROM {{ closing_rates }}
WHERE extraction_timestamp > {{ as_of }} - INTERVAL 48 HOURS
