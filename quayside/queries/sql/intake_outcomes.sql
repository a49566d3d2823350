WITH outcomes AS (
    SELECT 'rates' AS feed, reason FROM {{ rate_entries }}
    UNION ALL SELECT 'rates', 'invalid_document' FROM {{ rate_documents }} WHERE errors <> ''
    UNION ALL SELECT 'indicators', reason FROM {{ checked_indicator_records }}
    UNION ALL SELECT 'indicators', 'unreadable_page' FROM {{ page_records }}
        WHERE endpoint = 'indicator' AND records IS NULL
    UNION ALL SELECT 'users', reason FROM {{ user_elements }}
    UNION ALL SELECT 'users', 'unreadable_file' FROM landed_files
        WHERE kind = 'users' AND json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'ARRAY'
    UNION ALL SELECT 'csv_files', reason FROM {{ csv_records }}
)
SELECT feed, coalesce(reason, 'fits') AS outcome, count(*) AS n_rows
FROM outcomes
GROUP BY feed, outcome
