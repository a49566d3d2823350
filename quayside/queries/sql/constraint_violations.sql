WITH counted AS (
    SELECT 'staged_rates' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|base_currency|target_currency|rate)$')) AS '\1_missing',
        count(if(length(COLUMNS('^(.*_currency)$')) > 3, 1, NULL)) AS '\1_too_long',
        count(*) FILTER (length(source) > 50) AS source_too_long
    FROM staged_rates
    UNION ALL BY NAME
    SELECT 'staged_indicators' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|country_code|indicator_code)$')) AS '\1_missing',
        count(*) FILTER (length(country_code) > 3) AS country_code_too_long,
        count(*) FILTER (length(country_name) > 100) AS country_name_too_long,
        count(*) FILTER (length(indicator_code) > 50) AS indicator_code_too_long,
        count(*) FILTER (length(indicator_name) > 255) AS indicator_name_too_long,
        count(*) FILTER (length(source) > 50) AS source_too_long
    FROM staged_indicators
    UNION ALL BY NAME
    SELECT 'prod_rates' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|base_currency|target_currency|rate|effective_date)$')) AS '\1_missing',
        count(if(length(COLUMNS('^(.*_currency)$')) > 3, 1, NULL)) AS '\1_too_long',
        count(*) - count(DISTINCT (base_currency, target_currency, effective_date)) AS key_repeated
    FROM prod_rates
    UNION ALL BY NAME
    SELECT 'prod_indicators' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|country_code|year)$')) AS '\1_missing',
        count(*) FILTER (length(country_code) > 3) AS country_code_too_long,
        count(*) FILTER (length(country_name) > 100) AS country_name_too_long,
        count(*) - count(DISTINCT (country_code, year)) AS key_repeated
    FROM prod_indicators
    UNION ALL BY NAME
    SELECT 'prod_metrics' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|metric_name)$')) AS '\1_missing',
        count(*) FILTER (length(metric_name) > 100) AS metric_name_too_long,
        count(*) - count(DISTINCT metric_name) AS key_repeated
    FROM prod_metrics
    UNION ALL BY NAME
    SELECT 'job_runs' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|dag_id)$')) AS '\1_missing',
        count(if(length(COLUMNS('^(dag_id|run_id)$')) > 250, 1, NULL)) AS '\1_too_long',
        count(*) FILTER (length(state) > 50) AS state_too_long
    FROM job_runs
    UNION ALL BY NAME
    SELECT 'table_stats' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|schema_name|table_name)$')) AS '\1_missing',
        count(*) FILTER (length(schema_name) > 100) AS schema_name_too_long,
        count(*) FILTER (length(table_name) > 255) AS table_name_too_long
    FROM table_stats
    UNION ALL BY NAME
    SELECT 'quality_checks' AS table_name, count(id) - count(DISTINCT id) AS id_repeated,
        count(*) - count(COLUMNS('^(id|check_name|table_name|status)$')) AS '\1_missing',
        count(if(length(COLUMNS('^(.*_name)$')) > 255, 1, NULL)) AS '\1_too_long',
        count(*) FILTER (length(status) > 20) AS status_too_long
    FROM quality_checks
)
UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE n_rows
