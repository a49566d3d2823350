SELECT there.base_currency, there.target_currency, there.effective_date, there.rate, back.rate AS rate_back,
    (there.rate * back.rate)::DOUBLE AS round_trip
FROM prod_rates AS there
JOIN prod_rates AS back
    ON back.base_currency = there.target_currency
    AND back.target_currency = there.base_currency
    AND back.effective_date = there.effective_date
WHERE there.base_currency < there.target_currency AND there.rate * back.rate NOT BETWEEN 0.99 AND 1.01
