WITH calendar AS (
    SELECT base_currency, target_currency,
        unnest(generate_series(DATE '2026-04-01', DATE '2026-06-01', INTERVAL 1 DAY))::DATE AS rate_date
    FROM (SELECT DISTINCT base_currency, target_currency FROM prod_rates)
)
SELECT calendar.*, effective_date AS quoted_date, rate, (rate_date - effective_date)::INT AS age_days
FROM calendar ASOF JOIN prod_rates AS quoted
    ON calendar.base_currency = quoted.base_currency
    AND calendar.target_currency = quoted.target_currency
    AND rate_date >= effective_date
