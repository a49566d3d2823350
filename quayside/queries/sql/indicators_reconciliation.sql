WITH measures (indicator_code, measure, digits) AS (
    VALUES ('NY.GDP.MKTP.CD', 'gdp_usd', 2), ('SP.POP.TOTL', 'population_total', 0),
        ('FP.CPI.TOTL.ZG', 'inflation_rate', 4), ('SL.UEM.TOTL.ZS', 'unemployment_rate', 4)
), newest AS (
    SELECT country_code, year, measure,
        (CASE digits WHEN 0 THEN round(value) WHEN 2 THEN round(value, 2) ELSE value END)::DECIMAL(24, 4)
            AS newest_value
    FROM staged_indicators JOIN measures USING (indicator_code)
    WHERE year IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, year, measure ORDER BY extraction_timestamp DESC NULLS LAST, id DESC
    ) = 1
)
SELECT newest.*,
    (CASE measure WHEN 'gdp_usd' THEN gdp_usd WHEN 'population_total' THEN population_total
        WHEN 'inflation_rate' THEN inflation_rate ELSE unemployment_rate END)::DECIMAL(24, 4) AS stored_value
FROM newest LEFT JOIN prod_indicators USING (country_code, year)
WHERE newest_value IS DISTINCT FROM stored_value
