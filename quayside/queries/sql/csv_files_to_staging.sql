SELECT file_id, row_number, filename, to_json(map(header, fields))::VARCHAR AS row_data, source,
    landed_at AS ingestion_timestamp
FROM {{ csv_records }}
WHERE fits
