SELECT base_currency, target_currency, date_trunc('month', effective_date)::DATE AS month_start,
    count(*)::INT AS n_days,
    first(rate ORDER BY effective_date) AS open_rate, last(rate ORDER BY effective_date) AS close_rate,
    min(rate) AS low_rate, max(rate) AS high_rate,
    round(((sum(rate) * 1000000000)::HUGEINT // count(*)) * 0.000000001, 8)::DECIMAL(20, 8) AS avg_rate
FROM prod_rates
GROUP BY ALL
