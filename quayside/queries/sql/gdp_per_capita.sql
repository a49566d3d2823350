SELECT concat_ws('_', 'gdp_per_capita', country_code, year) AS metric_name,
    TRY_CAST(per_capita AS DECIMAL(20, 4)) AS metric_value, {{ as_of }} AS calculated_at,
    'production.country_indicators' AS lineage
FROM {{ per_capita }}
