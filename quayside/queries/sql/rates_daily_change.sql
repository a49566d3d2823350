SELECT base_currency, target_currency, effective_date, rate,
    lag(effective_date) OVER history AS previous_date, lag(rate) OVER history AS previous_rate,
    100 * (rate - previous_rate) / nullif(previous_rate, 0) AS change_pct
FROM prod_rates
WINDOW history AS (PARTITION BY base_currency, target_currency ORDER BY effective_date)
