WITH listed AS {{ listed_tables }},
sizes AS (
    SELECT full_name, n_files, size_bytes FROM listed WHERE in_warehouse
    UNION ALL
    SELECT 'ALL', coalesce(sum(n_files), 0)::BIGINT, coalesce(sum(size_bytes), 0)::BIGINT FROM listed
), in_units AS (
    SELECT *, 1::HUGEINT << (10 * step) AS unit, (2 * size_bytes::HUGEINT + unit) // (2 * unit) AS n
    FROM (SELECT *, unnest(range(6)) AS step FROM sizes)
)
SELECT full_name, n_files, size_bytes,
    arg_min(n || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][step + 1], step) AS size_pretty
FROM in_units
WHERE n < 10240 OR step = 5
GROUP BY ALL
