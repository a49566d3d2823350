SELECT schema_name, count(*) AS n_tables, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM {{ newest_snapshots }}
GROUP BY schema_name
