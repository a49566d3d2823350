WITH slots AS (
    SELECT kind, period, unnest(generate_series(due::TIMESTAMPTZ, {{ as_of }} - period, period)) AS due_at
    FROM (VALUES
        ('extract_rates', '2026-04-26 06:00', INTERVAL 1 DAY),
        ('load_warehouse', '2026-04-26 07:00', INTERVAL 1 DAY),
        ('extract_indicators', '2026-04-26 02:00', INTERVAL 7 DAYS),
        ('monitor_health', '2026-04-26 00:00', INTERVAL 6 HOURS)
    ) AS schedules (kind, due, period)
), jobs AS (
    SELECT dag_id, min(start_time) AS first_start FROM job_runs GROUP BY dag_id
)
SELECT dag_id, due_at
FROM jobs JOIN slots ON starts_with(dag_id, kind || '__')
WHERE due_at >= {{ as_of }} - INTERVAL 30 DAYS AND due_at > first_start AND NOT EXISTS (
    FROM job_runs WHERE job_runs.dag_id = jobs.dag_id AND start_time >= due_at AND start_time < due_at + period
)
