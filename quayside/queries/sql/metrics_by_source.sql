WITH named AS (
    SELECT *, list_distinct(source_tables) AS sources FROM prod_metrics
)
SELECT source_table, count(*) AS n_rows, count(DISTINCT metric_name) AS n_metrics, max(calculated_at) AS last_calculated
FROM (SELECT *, unnest(if(len(sources) > 0, sources, [NULL])) AS source_table FROM named)
GROUP BY source_table
