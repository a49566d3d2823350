WITH latest AS (
    SELECT target_currency AS currency, max(effective_date) AS rate_date, arg_max(rate, effective_date) AS rate
    FROM prod_rates
    WHERE base_currency = 'USD' AND rate > 0
    GROUP BY target_currency
)
SELECT country_code, year, currency, rate_date, rate, gdp_usd::DOUBLE * rate AS gdp,
    gdp / nullif(population_total, 0) AS gdp_per_capita
FROM (SELECT *, unnest(['EUR', 'EGP']) AS currency FROM prod_indicators WHERE gdp_usd IS NOT NULL)
LEFT JOIN latest USING (currency)
