SELECT country_code, year, max(country_name) AS country_name,
    TRY_CAST(round(max(value) FILTER (indicator_code = 'NY.GDP.MKTP.CD'), 2) AS DECIMAL(20, 2)) AS gdp_usd,
    TRY_CAST(round(max(value) FILTER (indicator_code = 'SP.POP.TOTL')) AS BIGINT) AS population_total,
    TRY_CAST(max(value) FILTER (indicator_code = 'FP.CPI.TOTL.ZG') AS DECIMAL(10, 4)) AS inflation_rate,
    TRY_CAST(max(value) FILTER (indicator_code = 'SL.UEM.TOTL.ZS') AS DECIMAL(10, 4)) AS unemployment_rate
FROM staged_indicators
WHERE year IS NOT NULL AND indicator_code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS')
GROUP BY country_code, year
