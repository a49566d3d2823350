SELECT file_id, record_no, user_id, username, email, phone, company_name, landed_at AS extraction_timestamp,
    element::VARCHAR AS raw_response
FROM {{ user_elements }}
WHERE reason IS NULL
