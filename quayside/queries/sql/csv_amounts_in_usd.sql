WITH written AS (
    SELECT file_id, row_number, fields[list_position(header, 'booked_on')] AS day,
        fields[list_position(header, 'currency')] AS currency, fields[list_position(header, 'amount')] AS figure
    FROM {{ csv_records }}
    WHERE fits AND list_has_all(header, ['booked_on', 'currency', 'amount'])
), bookings AS (
    SELECT file_id, row_number,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS booked_on,
        currency,
        CASE WHEN regexp_full_match(figure, '-?\d{1,12}(\.\d\d?)?') THEN figure::DECIMAL(14, 2) END AS amount
    FROM written
), priced AS (
    SELECT *, if(currency = 'USD', 1, (
        SELECT arg_max(rate, effective_date) FROM prod_rates
        WHERE base_currency = currency AND target_currency = 'USD' AND rate > 0 AND effective_date <= booked_on
    )) AS usd_rate
    FROM bookings
)
SELECT *, round(amount * usd_rate, 2)::DECIMAL(28, 2) AS amount_usd
FROM priced
