-- The code of every record of the country catalog.
SELECT batch_id, fetched_at,
    CASE WHEN json_type(record, '$.id') = 'VARCHAR' THEN left(record ->> '$.id', 3) ELSE '' END AS country_code
FROM (SELECT batch_id, fetched_at, unnest(records) AS record FROM {{ page_records }} WHERE endpoint = 'country')
