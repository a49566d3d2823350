"""Run log reports. Unless stated otherwise, all records are counted, including duplicates and retries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc_nulls_last,
    lit,
    max_by,
    percentile_approx,
    to_date,
)

from quayside.functions.numbers import exact_mean, percentage, ratio
from quayside.functions.times import subtract_duration, timestamp_literal, is_recent
from quayside.operators.latest import latest_per_key, top_rows
from quayside.operators.ordered import find_streaks
from quayside.policy import (
    FAILED,
    HEALTHY_SUCCESS_PERCENT,
    RUN_LOOKBACK,
    RUN_TIME_LIMIT,
    RUNNING,
    SUCCESS,
)

# The rank error of an approximate percentile is at most 1 / accuracy of the group's row count.
_PERCENTILE_ACCURACY = 1000


def summarise_recent_runs(
    runs: DataFrame, as_of: datetime, lookback: timedelta = RUN_LOOKBACK
) -> DataFrame:
    """Return the count, mean duration and latest end time of recently recorded runs, per job and state."""
    return (
        runs.where(is_recent("recorded_at", as_of, lookback))
        .groupBy("dag_id", "state")
        .agg(
            count("*").alias("run_count"),
            _coalesce_to_zero(exact_mean("duration_seconds", "decimal(10,2)")).alias(
                "avg_duration"
            ),
            F.max("end_time").alias("last_run"),
        )
    )


def summarise_all_runs(runs: DataFrame) -> DataFrame:
    """Return one row with the run, success and job counts, and the success rate as a percentage."""
    return runs.agg(
        count("*").alias("total_runs"),
        _count(SUCCESS).alias("successful"),
        percentage(_count(SUCCESS), count("*"), "decimal(4,1)").alias("success_rate"),
        count_distinct("dag_id").alias("active_dags"),
    )


def build_scorecard(
    runs: DataFrame, healthy_percent: int = HEALTHY_SUCCESS_PERCENT
) -> DataFrame:
    """Return run metrics per job. A job is healthy if its unrounded success rate exceeds ``healthy_percent``."""
    return runs.groupBy("dag_id").agg(
        count("*").alias("n_runs"),
        F.max("start_time").alias("last_start"),
        exact_mean("duration_seconds", "decimal(10,1)").alias("avg_duration"),
        percentage(_count(SUCCESS), count("*"), "int").alias("success_pct"),
        (_count(SUCCESS) * 100 > count("*") * healthy_percent).alias("is_healthy"),
    )


def count_by_state(runs: DataFrame) -> DataFrame:
    """Count runs per job and non-null state. Per-state totals have a null ``dag_id``."""
    groups = runs.where("state is not null").groupingSets(
        [["dag_id", "state"], ["state"]], "dag_id", "state"
    )
    return groups.agg(count("*").alias("n"))


def get_latest_runs(runs: DataFrame, n: int = 100, per_job: bool = False) -> DataFrame:
    """Return the ``n`` most recently started runs, overall or per job, with their rank in ``place``."""
    return top_rows(
        runs, [desc_nulls_last("start_time"), "id"], n, ["dag_id"] if per_job else []
    )


def get_duration_series(runs: DataFrame, n: int = 30) -> DataFrame:
    """Return each job's last ``n`` run durations, with the start time formatted as a chart label."""
    return get_latest_runs(
        runs.where("start_time is not null"), n, per_job=True
    ).select(
        "dag_id",
        "place",
        date_format("start_time", "MM/dd HH:mm").alias("label"),
        "duration_seconds",
    )


def estimate_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of successful runs, per job and overall (null ``dag_id``)."""
    successful_runs = runs.where(
        (col("state") == SUCCESS) & col("duration_seconds").isNotNull()
    )
    percentiles = percentile_approx(
        "duration_seconds", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        successful_runs.rollup("dag_id")
        .agg(count("*").alias("n_runs"), percentiles.alias("estimates"))
        .selectExpr(
            "dag_id",
            "n_runs",
            "estimates[0] as p50",
            "estimates[1] as p95",
            "estimates[2] as p99",
        )
    )


def summarise_outcomes(runs: DataFrame) -> DataFrame:
    """Return one row per run with its attempt count, final state and whether it recovered from a failure."""
    run_summaries = latest_per_key(
        runs.where("run_id is not null"),
        keys=["dag_id", "run_id"],
        order=["start_time", "end_time", "id"],
        values=["state"],
        summaries=[
            count("*").alias("n_records"),
            count_distinct("start_time").alias("n_attempts"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            _count(FAILED).alias("n_failed"),
        ],
    )
    return run_summaries.select(
        "dag_id",
        "run_id",
        "n_records",
        "n_attempts",
        "first_start",
        "last_end",
        col("state").alias("final_state"),
        (col("state").eqNullSafe(SUCCESS) & (col("n_failed") > 0)).alias("recovered"),
    )


def find_stuck_attempts(
    runs: DataFrame, as_of: datetime, time_limit: timedelta = RUN_TIME_LIMIT
) -> DataFrame:
    """Return running attempts that started more than ``time_limit`` ago and have no terminal record.

    A terminal record has an end time or any state other than running, including null. Its run ID or start time may be
    missing, so within a job it is matched by either: by start time, or by run ID unless known to predate the attempt.
    """
    is_running = col("state").eqNullSafe(RUNNING) & col("end_time").isNull()
    terminal_records = runs.where(~is_running)
    effective_end = coalesce("end_time", "start_time", timestamp_literal(as_of))
    run_end_times = terminal_records.groupBy("dag_id", "run_id").agg(
        F.max(effective_end).alias("last_end")
    )
    return (
        runs.where(
            is_running
            & (
                col("start_time")
                < timestamp_literal(subtract_duration(as_of, time_limit))
            )
        )
        .groupBy("dag_id", "run_id", "start_time")
        .agg(F.max("recorded_at").alias("last_heard"))
        .join(
            terminal_records.select("dag_id", "start_time").distinct(),
            ["dag_id", "start_time"],
            "left_anti",
        )
        .join(run_end_times, ["dag_id", "run_id"], "left")
        .where("last_end is null or last_end < start_time")
        .select("dag_id", "run_id", "start_time", "last_heard")
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failed attempts, deduplicating its records by start time."""
    finished = runs.where(
        col("start_time").isNotNull() & col("state").isin(SUCCESS, FAILED)
    )
    attempts = finished.groupBy("dag_id", "start_time").agg(
        max_by(col("state") == FAILED, "id").alias("failed")
    )
    return find_streaks(
        attempts, ["dag_id"], ["start_time"], col("failed"), cut_from=finished
    ).selectExpr(
        "dag_id",
        "first.start_time as first_failure",
        "last.start_time as last_failure",
        "length as n_failures",
        "ended_by.start_time as recovered_at",
    )


def compute_daily_totals(runs: DataFrame) -> DataFrame:
    """Aggregate run counts and total duration per job and start date. Results can be merged across batches."""
    return (
        runs.where("start_time is not null")
        .groupBy("dag_id", to_date("start_time").alias("run_date"))
        .agg(
            count("*").alias("n_runs"),
            _count(SUCCESS).alias("n_success"),
            _count(FAILED).alias("n_failed"),
            count("duration_seconds").alias("n_timed"),
            F.sum("duration_seconds").alias("total_seconds"),
            F.max("end_time").alias("last_run"),
        )
    )


def add_daily_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the daily totals of two batches of the run log."""
    sum_columns = ("n_runs", "n_success", "n_failed", "n_timed", "total_seconds")
    return (
        earlier.unionByName(later)
        .groupBy("dag_id", "run_date")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("last_run").alias("last_run")
        )
    )


def build_daily_health_report(totals: DataFrame) -> DataFrame:
    """Build a report from the daily totals, replacing total duration with mean duration."""
    mean = _coalesce_to_zero(
        ratio(col("total_seconds"), col("n_timed"), "decimal(10,2)")
    )
    return totals.select(
        "dag_id",
        "run_date",
        "n_runs",
        "n_success",
        "n_failed",
        mean.alias("avg_duration"),
        "last_run",
    )


def _count(state: str) -> Column:
    return count_if(col("state") == state)


def _coalesce_to_zero(duration: Column) -> Column:
    return coalesce(duration, lit(0).cast("decimal(10,2)"))
