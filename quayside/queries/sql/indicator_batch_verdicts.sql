WITH errors AS (
    SELECT batch_id, count(*) AS found FROM {{ indicator_record_errors }} GROUP BY batch_id
), batches AS (
    SELECT batch_id,
        coalesce(sum(len(records)) FILTER (endpoint = 'indicator'), 0)::BIGINT AS n_records,
        count(DISTINCT [requested_indicator]) FILTER (endpoint = 'indicator' AND len(records) > 0) AS n_indicators
    FROM {{ page_records }}
    GROUP BY batch_id
)
SELECT batches.*, coalesce(found, 0) AS n_errors, n_records > 0 AND found IS NULL AND n_indicators >= 2 AS is_valid
FROM batches LEFT JOIN errors USING (batch_id)
