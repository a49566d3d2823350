SELECT payload_id, errors = '' AS is_valid, errors, n_rates::INT AS n_rates
FROM {{ rate_documents }}
