SELECT batch_id, count(*) AS n_inputs, count(*) FILTER (errors <> '') AS n_invalid,
    min(payload_id) FILTER (errors <> '') AS first_invalid_id, bool_and(errors = '') AS accepted
FROM {{ rate_documents }}
GROUP BY batch_id
