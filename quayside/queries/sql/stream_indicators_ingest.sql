SELECT * FROM {{ indicators_extract_to_staging }}
