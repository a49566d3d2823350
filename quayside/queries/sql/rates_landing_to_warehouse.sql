WITH staged_rates AS (SELECT *, payload_id AS id FROM {{ rates_extract_to_staging }})
SELECT * FROM {{ rates_warehouse_upsert }}
