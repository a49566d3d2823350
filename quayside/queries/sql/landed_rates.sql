SELECT payload_id, base_currency, target_currency, rate, extraction_timestamp
FROM {{ rate_entries }}
WHERE reason IS NULL
