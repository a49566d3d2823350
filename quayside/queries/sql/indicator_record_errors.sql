WITH records AS (
    SELECT records.*, batch_id FROM {{ indicator_records }} AS records JOIN indicator_pages USING (page_id)
)
SELECT page_id, record_no, 'Missing country_code' AS error, batch_id FROM records WHERE coalesce(country_code, '') = ''
UNION ALL
SELECT page_id, record_no, 'Missing indicator_code', batch_id FROM records WHERE coalesce(indicator_code, '') = ''
UNION ALL
SELECT page_id, record_no, 'Missing year', batch_id FROM records WHERE year IS NULL
