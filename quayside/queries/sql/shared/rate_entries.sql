-- The entries of valid rate documents, with a reason on those that can't be staged.
WITH entries AS (
    SELECT payload_id, batch_id, requested_base AS base_currency, raw_time, extraction_timestamp,
        unnest(json_keys(doc, '$.rates')) AS target_currency, unnest(doc ->> '$.rates.*') AS raw_rate
    FROM {{ rate_documents }}
    WHERE errors = ''
)
SELECT *,
    CASE raw_rate WHEN 'true' THEN 1 WHEN 'false' THEN 0
        ELSE TRY_CAST(round(TRY_CAST(raw_rate AS DECIMAL(38, 24)), 8) AS DECIMAL(20, 8))
    END AS rate,
    CASE WHEN length(base_currency) > 3 THEN 'base_too_long'
        WHEN length(target_currency) > 3 THEN 'target_too_long'
        WHEN rate IS NULL THEN 'rate_out_of_range'
        WHEN raw_time IS NOT NULL AND extraction_timestamp IS NULL THEN 'bad_timestamp'
    END AS reason
FROM entries
