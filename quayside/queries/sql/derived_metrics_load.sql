SELECT metric_name, metric_value, calculated_at,
    CASE WHEN source_tables IS NOT NULL THEN coalesce(array_to_string(source_tables, ','), '') END AS lineage
FROM prod_metrics
UNION ALL
SELECT * FROM {{ gdp_per_capita }} ANTI JOIN prod_metrics USING (metric_name)
