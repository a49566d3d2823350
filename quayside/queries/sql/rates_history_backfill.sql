SELECT base_currency, target_currency, effective_date, if(stored.id IS NULL, 'insert', 'update') AS action,
    stored.rate AS old_rate, closing.rate AS new_rate, closing.id AS staged_id
FROM {{ closing_rates }} AS closing
LEFT JOIN prod_rates AS stored USING (base_currency, target_currency, effective_date)
WHERE stored.id IS NULL OR stored.rate <> closing.rate
