SELECT id, country_code, indicator_code, year, extraction_timestamp AS revised_at,
    lag(value) OVER (PARTITION BY country_code, indicator_code, year ORDER BY extraction_timestamp, id) AS old_value,
    value AS new_value, new_value - old_value AS delta
FROM staged_indicators
WHERE year IS NOT NULL AND value IS NOT NULL AND extraction_timestamp IS NOT NULL
QUALIFY delta <> 0
