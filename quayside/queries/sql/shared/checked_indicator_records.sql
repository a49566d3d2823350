-- The landed indicator records that have a value, with a reason on those that can't be staged.
SELECT * EXCLUDE (value), TRY_CAST(value AS DECIMAL(20, 4)) AS number,
    CASE WHEN country_code IS NULL THEN 'country_code_missing'
        WHEN length(country_code) > 3 THEN 'country_code_too_long'
        WHEN length(country_name) > 100 THEN 'country_name_too_long'
        WHEN indicator_code IS NULL THEN 'indicator_code_missing'
        WHEN length(indicator_code) > 50 THEN 'indicator_code_too_long'
        WHEN length(indicator_name) > 255 THEN 'indicator_name_too_long'
        WHEN number IS NULL AND isfinite(TRY_CAST(value AS DOUBLE)) THEN 'value_out_of_range'
        WHEN number IS NULL THEN 'value_unreadable'
    END AS reason
FROM {{ indicator_records }}
WHERE value IS NOT NULL
