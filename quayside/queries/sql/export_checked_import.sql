WITH lines AS (
    SELECT 'export_rates' AS table_name, line_id, line.rate::DECIMAL(38, 8) AS value, held.id IS NOT NULL AS is_held,
        held.rate::DECIMAL(38, 8) AS held_value,
        line.id IS NULL OR base_currency IS NULL OR target_currency IS NULL OR line.rate IS NULL
            OR effective_date IS NULL AS has_null,
        length(base_currency) > 3 OR length(target_currency) > 3 AS is_long,
        count(*) OVER (PARTITION BY line.id) > 1
            OR count(*) OVER (PARTITION BY base_currency, target_currency, effective_date) > 1 AS is_shared
    FROM export_rates AS line LEFT JOIN prod_rates AS held USING (base_currency, target_currency, effective_date)
    UNION ALL
    SELECT 'export_indicators', line_id, line.gdp_usd, held.id IS NOT NULL, held.gdp_usd,
        line.id IS NULL OR country_code IS NULL OR year IS NULL,
        length(country_code) > 3 OR length(line.country_name) > 100,
        count(*) OVER (PARTITION BY line.id) > 1 OR count(*) OVER (PARTITION BY country_code, year) > 1
    FROM export_indicators AS line LEFT JOIN prod_indicators AS held USING (country_code, year)
)
SELECT table_name, line_id,
    CASE WHEN has_null THEN 'not_null' WHEN is_long THEN 'max_length' WHEN is_shared THEN 'unique'
        WHEN is_held THEN 'present' ELSE 'loaded'
    END AS outcome,
    if(outcome = 'loaded', value, held_value) AS stored_value
FROM lines
