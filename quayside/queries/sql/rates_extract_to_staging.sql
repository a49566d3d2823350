SELECT payload_id, base_currency, target_currency, rate, extraction_timestamp
FROM {{ rate_entries }}
WHERE reason IS NULL AND batch_id IN (SELECT batch_id FROM {{ rate_batch_gate }} WHERE accepted)
