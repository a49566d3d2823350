SELECT country_code, count(DISTINCT batch_id) AS n_batches, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{ catalog_entries }}
GROUP BY country_code
