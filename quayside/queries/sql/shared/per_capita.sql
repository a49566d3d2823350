-- GDP per head to four decimals. DuckDB divides decimals as doubles, so here and in the means elsewhere,
-- whole numbers are divided to one more digit than is needed, and that is rounded.
SELECT *, round(((gdp_usd * 100)::HUGEINT * 1000 // nullif(population_total, 0)) * 0.00001, 4) AS per_capita
FROM prod_indicators
WHERE gdp_usd IS NOT NULL AND population_total IS NOT NULL
