SELECT 'status' AS filter_name, status AS filter_value FROM quality_checks
UNION
SELECT 'base_currency', base_currency FROM prod_rates
