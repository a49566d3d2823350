SELECT base_currency, effective_date,
    count(*) FILTER (abs(closing.rate - stored.rate) <= 0.01 * abs(stored.rate)) AS n_agree,
    count(*) FILTER (abs(closing.rate - stored.rate) > 0.01 * abs(stored.rate)) AS n_differ,
    count(*) FILTER (stored.id IS NULL) AS n_only_staged,
    count(*) FILTER (closing.id IS NULL) AS n_only_production
FROM {{ closing_rates }} AS closing
FULL JOIN prod_rates AS stored USING (base_currency, target_currency, effective_date)
GROUP BY ALL
