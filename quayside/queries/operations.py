"""Operational reports on warehouse jobs, data quality checks and storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.times import subtract_duration
from quayside.models.failure_risk import score_runs
from quayside.models.size_forecast import forecast_sizes
from quayside.operators.conform import count_violations
from quayside.operators.union import union_all
from quayside.plans import checks, runs, schedule, staging, storage
from quayside.policy import FAIL, INDICATOR_LOOKBACK, RATE_LOOKBACK, RUN_LOOKBACK, WARN
from quayside.queries import AS_OF
from quayside.schemas import (
    JOB_RUNS,
    PROD_INDICATORS,
    PROD_METRICS,
    PROD_RATES,
    QUALITY_CHECKS,
    STAGED_INDICATORS,
    STAGED_RATES,
    TABLE_STATS,
)
from quayside.sources.sizes import get_table_sizes
from quayside.sources.tables import read_table

COUNTED_TABLES = (
    STAGED_RATES,
    STAGED_INDICATORS,
    PROD_RATES,
    PROD_INDICATORS,
    PROD_METRICS,
    JOB_RUNS,
    TABLE_STATS,
    QUALITY_CHECKS,
)


def run_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise the last seven days of runs per job and state."""
    return runs.summarise_recent_runs(
        read_table(spark, data_dir, JOB_RUNS, subtract_duration(as_of, RUN_LOOKBACK)),
        as_of,
    )


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the entire run log."""
    return runs.summarise_all_runs(read_table(spark, data_dir, JOB_RUNS))


def job_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest start time, mean duration, success rate and health flag."""
    return runs.build_scorecard(read_table(spark, data_dir, JOB_RUNS))


def runs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by state, per job and overall."""
    return runs.count_by_state(read_table(spark, data_dir, JOB_RUNS))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 latest runs, both overall and per job."""
    run_log = read_table(spark, data_dir, JOB_RUNS)
    return union_all(
        runs.get_latest_runs(run_log, per_job=per_job).select(
            lit(scope).alias("scope"),
            "id",
            "place",
            "dag_id",
            "state",
            "start_time",
            "duration_seconds",
        )
        for scope, per_job in (("all", False), ("job", True))
    )


def run_duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's last 30 run durations for charting."""
    return runs.get_duration_series(read_table(spark, data_dir, JOB_RUNS))


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of successful runs, as a basis for timeouts."""
    return runs.estimate_duration_percentiles(read_table(spark, data_dir, JOB_RUNS))


def run_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's attempt count, final state and whether it succeeded on retry."""
    return runs.summarise_outcomes(read_table(spark, data_dir, JOB_RUNS))


def stuck_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the attempts still marked as running after an hour, indicating a hang or silent crash."""
    return runs.find_stuck_attempts(read_table(spark, data_dir, JOB_RUNS), as_of)


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's streaks of consecutive failures and their recovery times."""
    return runs.find_failure_streaks(read_table(spark, data_dir, JOB_RUNS))


def run_failure_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the failure risk of each run in the last seven days, using a model trained on earlier runs."""
    return score_runs(
        read_table(spark, data_dir, JOB_RUNS),
        trained_until=subtract_duration(as_of, RUN_LOOKBACK),
    )


def missed_schedule_slots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the runs scheduled in the last 30 days that never started."""
    return schedule.find_missed_slots(read_table(spark, data_dir, JOB_RUNS), as_of)


def loads_before_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads that started before that day's rate extraction had succeeded."""
    premature_runs = schedule.find_premature_runs(read_table(spark, data_dir, JOB_RUNS))
    return premature_runs.withColumnRenamed("last_needed_end", "last_extract_end")


def run_health_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the monitoring check results for recent runs."""
    return checks.run_checks(run_health(spark, data_dir, as_of), as_of)


def table_size_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the monitoring check results for table sizes."""
    return checks.size_checks(
        storage.filter_warehouse_tables(get_table_sizes(spark, data_dir)), as_of
    )


def recent_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest check results."""
    latest = checks.latest_results(read_table(spark, data_dir, QUALITY_CHECKS))
    return latest.select("place", *QUALITY_CHECKS.columns)


def checks_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the check results with a WARN or FAIL status."""
    return checks.filter_by_status(
        read_table(spark, data_dir, QUALITY_CHECKS), [WARN, FAIL]
    )


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, pass and warning counts of check results."""
    return checks.count_results(read_table(spark, data_dir, QUALITY_CHECKS))


def check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each check's incidents (consecutive non-passing results) with their severity and end time."""
    return checks.find_incidents(read_table(spark, data_dir, QUALITY_CHECKS))


def frequent_failing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checks that account for at least 1% of non-passing results."""
    frequent_failures = checks.frequent_failures(
        read_table(spark, data_dir, QUALITY_CHECKS)
    )
    return frequent_failures.withColumnRenamed("n_bad", "approx_count")


def dashboard_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the check statuses and base currencies that a dashboard can filter by."""
    return union_all(
        read_table(spark, data_dir, spec).select(
            lit(column).alias("filter_name"), col(column).alias("filter_value")
        )
        for spec, column in ((QUALITY_CHECKS, "status"), (PROD_RATES, "base_currency"))
    ).distinct()


def staging_readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each staging table has recent rows to load."""
    return staging.check_readiness(
        read_table(
            spark, data_dir, STAGED_RATES, subtract_duration(as_of, RATE_LOOKBACK)
        ),
        read_table(
            spark,
            data_dir,
            STAGED_INDICATORS,
            subtract_duration(as_of, INDICATOR_LOOKBACK),
        ),
        as_of,
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table used by the scheduled jobs."""
    return storage.summarise_tables(
        {spec: read_table(spark, data_dir, spec) for spec in COUNTED_TABLES}
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violating rows per table and constraint, e.g. to validate an export before importing it."""
    return union_all(
        count_violations(read_table(spark, data_dir, spec), spec).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in COUNTED_TABLES
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each warehouse table and the total storage size."""
    return storage.build_size_report(get_table_sizes(spark, data_dir))


def largest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five largest warehouse tables by size in bytes."""
    return storage.get_largest_tables(get_table_sizes(spark, data_dir))


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row and byte deltas between consecutive snapshots."""
    return storage.compute_growth(read_table(spark, data_dir, TABLE_STATS))


def tables_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tables by their latest recorded row count."""
    ranked = storage.rank_by_row_count(read_table(spark, data_dir, TABLE_STATS))
    return ranked.select(*storage.TABLE_KEY, "place", "row_count", "table_size_bytes")


def rows_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest recorded row counts per layer."""
    return storage.count_rows_per_layer(read_table(spark, data_dir, TABLE_STATS))


def table_size_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each table's size 30 days ahead and flag those that would trigger the size warning."""
    return forecast_sizes(read_table(spark, data_dir, TABLE_STATS), as_of)
