WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY metric_name) AS n_rows
    FROM prod_metrics
    QUALIFY row_number() OVER (PARTITION BY metric_name ORDER BY calculated_at DESC NULLS LAST, id DESC) = 1
)
SELECT metric_name, if(fresh.lineage IS NULL, kept.metric_value, fresh.metric_value) AS metric_value,
    coalesce(fresh.calculated_at, kept.calculated_at) AS calculated_at,
    kept.metric_value AS previous_value, coalesce(n_rows, 0) AS rows_before
FROM kept FULL JOIN {{ gdp_per_capita }} AS fresh USING (metric_name)
