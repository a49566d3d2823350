WITH earlier AS {{ table_row_counts }},
all_rates AS (
    SELECT * REPLACE ([0, id] AS id) FROM staged_rates
    UNION ALL BY NAME
    SELECT *, [1, payload_id] AS id FROM {{ rates_extract_to_staging }}
), all_indicators AS (
    FROM staged_indicators UNION ALL BY NAME FROM {{ indicators_extract_to_staging }}
), loaded AS (
    WITH staged_rates AS (FROM all_rates), staged_indicators AS (FROM all_indicators)
    FROM {{ warehouse_transform_load }}
)
SELECT table_name, row_count AS rows_before, rows_after, value_sum
FROM earlier JOIN loaded USING (table_name)
UNION ALL
SELECT table_name, row_count, row_count + (SELECT count(*) FROM {{ monitoring_health_report }}), NULL
FROM earlier
WHERE table_name = 'quality_checks'
