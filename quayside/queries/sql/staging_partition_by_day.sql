SELECT extraction_timestamp::DATE AS extraction_date, count(*) AS n_rows,
    count(DISTINCT (base_currency, target_currency)) AS n_pairs, count(raw_response) AS n_raw,
    min(id) AS min_id, max(id) AS max_id, sum(rate) AS rate_sum
FROM staged_rates
GROUP BY extraction_date
