WITH points AS (
    SELECT *, (epoch_us(recorded_at) - epoch_us({{ as_of }})) / 86400e6 AS day
    FROM table_stats
    WHERE recorded_at IS NOT NULL AND table_size_bytes IS NOT NULL
)
SELECT schema_name, table_name, count(*) AS n_points,
    CASE WHEN count(DISTINCT recorded_at) > 1 THEN regr_intercept(table_size_bytes, day) END AS fitted_bytes,
    fitted_bytes + 30 * regr_slope(table_size_bytes, day) AS forecast_bytes,
    forecast_bytes >= 1000000000 AS will_warn
FROM points
GROUP BY schema_name, table_name
