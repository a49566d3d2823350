-- Every record of every indicator page, with its value as text.
WITH records AS (
    SELECT page_id, requested_indicator, fetched_at,
        (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record
    FROM {{ page_records }}
    WHERE endpoint = 'indicator'
)
SELECT page_id, record_no,
    if(json_exists(record, '$.countryiso3code'), record ->> '$.countryiso3code', '') AS country_code,
    if(json_exists(record, '$.country.value'), record ->> '$.country.value', '') AS country_name,
    requested_indicator AS indicator_code,
    if(json_exists(record, '$.indicator.value'), record ->> '$.indicator.value', '') AS indicator_name,
    CASE WHEN regexp_full_match(record ->> '$.date', '[0-9]{1,4}') THEN (record ->> '$.date')::INT END AS year,
    record ->> '$.value' AS value,
    fetched_at AS extraction_timestamp
FROM records
