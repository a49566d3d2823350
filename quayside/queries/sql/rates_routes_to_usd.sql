WITH RECURSIVE links AS (
    SELECT base_currency, target_currency, arg_max(rate, effective_date)::DOUBLE AS rate
    FROM prod_rates
    WHERE rate > 0 AND base_currency <> target_currency
    GROUP BY ALL
), routes (currency, hops, next_currency, usd_rate) USING KEY (currency) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT base_currency, min(hops) + 1, min(target_currency), arg_min(rate * usd_rate, target_currency)
    FROM links JOIN routes ON target_currency = currency
    WHERE base_currency NOT IN (SELECT currency FROM recurring.routes)
    GROUP BY base_currency
)
SELECT *
FROM (SELECT DISTINCT base_currency AS currency FROM prod_rates WHERE base_currency <> 'USD')
LEFT JOIN routes USING (currency)
