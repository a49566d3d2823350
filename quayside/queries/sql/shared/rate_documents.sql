-- Landed rate documents with their broken rules and update time.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
    FROM fx_payloads
), parts AS (
    SELECT *, json_type(doc, '$.rates') AS rates_type, doc ->> '$.time_last_update_utc' AS raw_time,
        CASE WHEN rates_type = 'OBJECT' THEN len(list_distinct(json_keys(doc, '$.rates'))) END AS n_rates
    FROM parsed
)
SELECT payload_id, batch_id, requested_base, doc, raw_time, n_rates,
    CASE WHEN doc IS NULL THEN 'unreadable' ELSE concat_ws(',',
        CASE WHEN json_type(doc, '$.base_code') IS DISTINCT FROM 'VARCHAR' OR (doc ->> '$.base_code') = ''
            THEN 'missing_base_code' END,
        CASE WHEN rates_type IS NULL OR (doc -> '$.rates')::VARCHAR IN ('null', 'false', '0', '{}', '[]', '""')
            THEN 'missing_rates' END,
        CASE WHEN (doc ->> '$.result') IS DISTINCT FROM 'success' THEN 'non_success' END,
        CASE WHEN rates_type <> 'OBJECT' THEN 'rates_not_object' END,
        CASE WHEN rates_type IS NULL OR n_rates < 10 THEN 'too_few_rates' END,
        CASE WHEN list_has_any(json_type(doc, '$.rates.*'), ['VARCHAR', 'NULL', 'OBJECT', 'ARRAY'])
            THEN 'non_numeric_rate' END
    ) END AS errors,
    CASE WHEN json_type(doc, '$.time_last_update_utc') IS NULL THEN fetched_at
        ELSE coalesce(try_strptime(raw_time, '%a, %d %b %Y %H:%M:%S %z'), TRY_CAST(raw_time AS TIMESTAMPTZ))
    END AS extraction_timestamp
FROM parts
