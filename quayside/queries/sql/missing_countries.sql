SELECT batch_id, unnest(['EGY', 'SAU', 'ARE', 'QAT', 'JOR', 'LBN', 'IRQ', 'OMN', 'KWT', 'BHR']) AS country_code
FROM indicator_pages
EXCEPT
SELECT batch_id, country_code FROM {{ catalog_entries }}
