SELECT base_currency, max(extraction_timestamp) AS latest_ts,
    ((epoch_us({{ as_of }}) - epoch_us(latest_ts)) * 0.000001)::DECIMAL(20, 6) AS age_seconds,
    coalesce(latest_ts >= {{ as_of }} - INTERVAL 48 HOURS, false) AS is_fresh
FROM staged_rates
GROUP BY base_currency
