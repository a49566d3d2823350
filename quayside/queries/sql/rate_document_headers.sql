SELECT payload_id, batch_id, requested_base,
    CASE WHEN json_type(doc, '$.result') = 'VARCHAR' THEN doc ->> '$.result' END AS result,
    CASE WHEN json_type(doc, '$.base_code') = 'VARCHAR' THEN doc ->> '$.base_code' END AS base_code,
    extraction_timestamp AS updated_at
FROM {{ rate_documents }}
