SELECT id, country_code, country_name, indicator_code, year, value
FROM staged_indicators
WHERE country_code IN ('EGY', 'SAU', 'ARE', 'QAT', 'JOR', 'LBN', 'IRQ', 'OMN', 'KWT', 'BHR')
    AND indicator_code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS')
    AND year BETWEEN 2020 AND 2025
    AND value IS NOT NULL
