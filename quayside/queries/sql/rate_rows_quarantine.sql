SELECT payload_id, base_currency, target_currency, reason
FROM {{ rate_entries }}
WHERE reason IS NOT NULL
