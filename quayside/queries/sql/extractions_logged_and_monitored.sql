WITH rate_runs AS (
    SELECT 'extract_rates' AS dag_id, batch_id AS run_id, bool_and(accepted) AS succeeded,
        min(fetched_at) AS start_time, count(*) AS n_inputs, coalesce(sum(n), 0)::BIGINT AS rows_staged
    FROM fx_payloads
    JOIN (SELECT batch_id, accepted FROM {{ rate_batch_gate }}) AS gate USING (batch_id)
    LEFT JOIN (SELECT payload_id, count(*) AS n FROM {{ rates_extract_to_staging }} GROUP BY ALL) AS staged
        USING (payload_id)
    GROUP BY batch_id
), indicator_runs AS (
    SELECT 'extract_indicators', batch_id, count(n) > 0, min(fetched_at), count(*), coalesce(sum(n), 0)::BIGINT
    FROM indicator_pages
    LEFT JOIN (
        SELECT page_id, count(*) FILTER (reason IS NULL) AS n FROM {{ checked_indicator_records }} GROUP BY ALL
    ) AS valued USING (page_id)
    GROUP BY batch_id
)
SELECT dag_id, run_id, if(succeeded, 'success', 'failed') AS state, start_time, n_inputs, rows_staged,
    if(succeeded, 'PASS', 'WARN') AS check_status, if(bool_and(succeeded) OVER (), 'PASS', 'WARN') AS overall_status
FROM (FROM rate_runs UNION ALL FROM indicator_runs)
