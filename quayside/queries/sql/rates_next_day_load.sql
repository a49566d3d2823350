WITH early AS (
    SELECT payload_id FROM fx_payloads
    QUALIFY max(fetched_at) OVER (PARTITION BY batch_id) <= {{ as_of }} - INTERVAL 24 HOURS
), all_staged AS (
    SELECT *, payload_id AS id FROM {{ rates_extract_to_staging }}
), first_winners AS (
    WITH staged_rates AS (FROM all_staged SEMI JOIN early USING (payload_id))
    FROM {{ closing_rates }} WHERE extraction_timestamp > {{ as_of }} - INTERVAL 72 HOURS
), first_day AS (
    SELECT base_currency, target_currency, effective_date, rate, {{ as_of }} - INTERVAL 24 HOURS AS loaded_at
    FROM first_winners
    UNION ALL
    SELECT base_currency, target_currency, effective_date, rate, loaded_at
    FROM prod_rates ANTI JOIN first_winners USING (base_currency, target_currency, effective_date)
), second_day AS (
    WITH staged_rates AS (FROM all_staged), prod_rates AS (FROM first_day) FROM {{ rates_warehouse_upsert }}
), counted AS (
    SELECT base_currency, target_currency, extraction_timestamp::DATE AS effective_date, count(*) AS n
    FROM all_staged GROUP BY ALL
)
SELECT second_day.*, first_day.rate AS first_rate, coalesce(n, 0) AS n_staged
FROM second_day
LEFT JOIN first_day USING (base_currency, target_currency, effective_date)
LEFT JOIN counted USING (base_currency, target_currency, effective_date)
