SELECT page_id, record_no, country_code, country_name, indicator_code, indicator_name, year, number AS value,
    extraction_timestamp
FROM {{ checked_indicator_records }}
WHERE reason IS NULL
