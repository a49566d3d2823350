WITH rates AS {{ rates_warehouse_upsert }},
countries AS {{ indicators_warehouse_upsert }},
metrics AS (WITH prod_indicators AS (FROM countries) FROM {{ derived_metrics_load }})
SELECT 'staged_rates' AS table_name,
    count(*) FILTER (extraction_timestamp > {{ as_of }} - INTERVAL 48 HOURS) > 0 AS has_data,
    0 AS inserted, 0 AS updated, count(*) AS rows_after, sum(rate) AS value_sum
FROM staged_rates
UNION ALL
SELECT 'staged_indicators', count(*) FILTER (extraction_timestamp > {{ as_of }} - INTERVAL 168 HOURS) > 0,
    0, 0, count(*), sum(value)::DECIMAL(38, 8)
FROM staged_indicators
UNION ALL
SELECT 'prod_rates', NULL, count(*) - (SELECT count(*) FROM prod_rates),
    (SELECT count(*) FROM prod_rates
        JOIN {{ rates_latest_daily }} USING (base_currency, target_currency, effective_date)),
    count(*), sum(rate)
FROM rates
UNION ALL
SELECT 'prod_indicators', NULL, count(*) - (SELECT count(*) FROM prod_indicators),
    (SELECT count(*) FROM prod_indicators JOIN {{ indicators_pivot }} USING (country_code, year)),
    count(*), sum(gdp_usd)::DECIMAL(38, 8)
FROM countries
UNION ALL
SELECT 'prod_metrics', NULL, count(*) - (SELECT count(*) FROM prod_metrics), 0,
    count(*), sum(metric_value)::DECIMAL(38, 8)
FROM metrics
