WITH staged AS (
    SELECT 'staged_rates' AS table_name, extraction_timestamp, rate AS value FROM staged_rates
    UNION ALL
    SELECT 'staged_indicators', extraction_timestamp, value FROM staged_indicators
), judged AS (
    SELECT *, coalesce(extraction_timestamp < {{ as_of }} - INTERVAL 30 DAYS, false) AS expired FROM staged
)
SELECT table_name, extraction_timestamp::DATE AS extraction_date, count(*) FILTER (NOT expired) AS rows_kept,
    count(*) FILTER (expired) AS rows_purged, sum(value) FILTER (NOT expired) AS kept_sum
FROM judged
GROUP BY table_name, extraction_date
