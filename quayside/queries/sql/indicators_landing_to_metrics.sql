WITH staged_indicators AS {{ indicators_extract_to_staging }},
countries AS {{ indicators_warehouse_upsert }},
derived AS (WITH prod_indicators AS (FROM countries) FROM {{ gdp_per_capita }}),
earlier AS (FROM prod_metrics QUALIFY id = max(id) OVER (PARTITION BY metric_name))
SELECT countries.* EXCLUDE (loaded_at),
    if(earlier.id IS NULL, derived.metric_value, earlier.metric_value) AS gdp_per_capita,
    earlier.id IS NULL AND derived.metric_name IS NOT NULL AS metric_inserted
FROM countries
LEFT JOIN earlier ON earlier.metric_name = concat_ws('_', 'gdp_per_capita', country_code, year)
LEFT JOIN derived ON derived.metric_name = concat_ws('_', 'gdp_per_capita', country_code, year)
