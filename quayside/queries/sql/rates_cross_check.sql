WITH triangles AS (
    SELECT own.*, first_leg.rate * second_leg.rate AS implied
    FROM prod_rates AS own
    JOIN prod_rates AS first_leg
        ON first_leg.base_currency = own.base_currency AND first_leg.effective_date = own.effective_date
    JOIN prod_rates AS second_leg
        ON second_leg.target_currency = own.target_currency AND second_leg.effective_date = own.effective_date
    WHERE own.base_currency <> 'USD' AND own.target_currency <> 'USD'
        AND first_leg.target_currency = 'USD' AND first_leg.rate > 0
        AND second_leg.base_currency = 'USD' AND second_leg.rate > 0
)
SELECT base_currency, target_currency, effective_date, rate, implied::DOUBLE AS implied_rate, rate / implied AS ratio
FROM triangles
WHERE rate NOT BETWEEN 0.99 * implied AND 1.01 * implied
