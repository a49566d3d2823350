WITH winners AS {{ rates_latest_daily }}
SELECT base_currency, target_currency, effective_date, rate, {{ as_of }} AS loaded_at FROM winners
UNION ALL
SELECT base_currency, target_currency, effective_date, rate, loaded_at
FROM prod_rates ANTI JOIN winners USING (base_currency, target_currency, effective_date)
