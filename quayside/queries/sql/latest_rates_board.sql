SELECT base_currency, target_currency, effective_date, rate
FROM prod_rates
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY base_currency, target_currency)
