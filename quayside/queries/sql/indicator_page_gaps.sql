WITH requests AS (
    SELECT batch_id, requested_indicator,
        greatest(1, max(TRY_CAST(doc ->> '$[0].pages' AS BIGINT))
            FILTER (records IS NOT NULL AND json_type(doc, '$[0].pages') IN ('BIGINT', 'UBIGINT'))) AS pages_expected,
        coalesce(list(DISTINCT page_no::BIGINT) FILTER (records IS NOT NULL), []) AS landed,
        count(*) FILTER (records IS NULL) AS n_unusable
    FROM {{ page_records }}
    WHERE endpoint = 'indicator'
    GROUP BY batch_id, requested_indicator
)
SELECT batch_id, requested_indicator, pages_expected,
    len([n FOR n IN landed IF n BETWEEN 1 AND pages_expected]) AS pages_landed,
    list_min([n FOR n IN range(1, len(landed) + 2) IF n <= pages_expected AND NOT list_contains(landed, n)])
        AS first_missing_page,
    n_unusable,
    first_missing_page IS NULL AS is_complete
FROM requests
