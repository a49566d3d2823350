WITH wanted AS (
    SELECT country_code, unnest(['NY.GDP.MKTP.CD', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS']) AS indicator_code
    FROM (SELECT DISTINCT country_code FROM staged_indicators)
), covered AS (
    SELECT DISTINCT country_code, indicator_code, year, true AS found FROM staged_indicators WHERE value IS NOT NULL
)
SELECT country_code, indicator_code, count(found)::INT AS years_covered,
    (max(year) FILTER (found))::INT AS latest_year,
    coalesce(string_agg(year, ',' ORDER BY year) FILTER (found IS NULL), '') AS missing_years
FROM (SELECT *, unnest(range(2020, 2026)) AS year FROM wanted)
LEFT JOIN covered USING (country_code, indicator_code, year)
GROUP BY country_code, indicator_code
