WITH aged AS (
    SELECT *, indicator_code AS code, row_number() OVER (ORDER BY extraction_timestamp DESC NULLS LAST, id DESC) AS age
    FROM staged_indicators
)
SELECT country_code, year, arg_min(country_name, age) AS country_name,
    TRY_CAST(round(arg_min(value, age) FILTER (code = 'NY.GDP.MKTP.CD'), 2) AS DECIMAL(20, 2)) AS gdp_usd,
    TRY_CAST(round(arg_min(value, age) FILTER (code = 'SP.POP.TOTL')) AS BIGINT) AS population_total,
    TRY_CAST(arg_min(value, age) FILTER (code = 'FP.CPI.TOTL.ZG') AS DECIMAL(10, 4)) AS inflation_rate,
    TRY_CAST(arg_min(value, age) FILTER (code = 'SL.UEM.TOTL.ZS') AS DECIMAL(10, 4)) AS unemployment_rate
FROM aged
WHERE year IS NOT NULL AND code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS')
GROUP BY country_code, year
