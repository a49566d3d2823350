-- The newest staged rate of each pair and day.
SELECT base_currency, target_currency, extraction_timestamp::DATE AS effective_date, rate, extraction_timestamp, id
FROM staged_rates
WHERE extraction_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY base_currency, target_currency, extraction_timestamp::DATE ORDER BY extraction_timestamp DESC, id DESC
) = 1
