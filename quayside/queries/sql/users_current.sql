SELECT user_id, username, email, phone, company_name,
    count(*) OVER person AS n_snapshots, min(landed_at) OVER person AS first_seen, landed_at AS last_seen
FROM {{ user_elements }}
WHERE user_id IS NOT NULL
WINDOW person AS (PARTITION BY user_id)
QUALIFY row_number() OVER (person ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
