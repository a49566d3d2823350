SELECT *
FROM (
    SELECT id AS record_id, unnest([
        if(country_code IS NULL, 'country_code', NULL),
        if(country_name IS NULL, 'country_name', NULL),
        if(indicator_code IS NULL, 'indicator_code', NULL),
        if(year IS NULL, 'year', NULL),
        if(value IS NULL, 'value', NULL),
        if(extraction_timestamp IS NULL, 'extraction_timestamp', NULL)
    ]) AS field
    FROM staged_indicators
)
WHERE field IS NOT NULL
