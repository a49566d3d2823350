SELECT 'staged_rates' AS table_name, 48 AS lookback_hours, count(*) AS recent_rows, count(*) > 0 AS has_data
FROM staged_rates
WHERE extraction_timestamp > {{ as_of }} - INTERVAL 48 HOURS
UNION ALL
SELECT 'staged_indicators', 168, count(*), count(*) > 0
FROM staged_indicators
WHERE extraction_timestamp > {{ as_of }} - INTERVAL 168 HOURS
