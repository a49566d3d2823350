SELECT * REPLACE (TRY_CAST(value AS DECIMAL(20, 4)) AS value) FROM {{ indicator_records }}
