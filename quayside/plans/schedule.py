"""Check the run log against the schedule for missed runs and loads that started before their upstream job succeeded."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    substr,
    substring_index,
    to_date,
    unix_micros,
)

from quayside.functions.times import as_utc, to_micros
from quayside.operators.lookup import lookup
from quayside.operators.union import literal_rows
from quayside.policy import SCHEDULES, SITE_SEPARATOR, SUCCESS, Schedule

_REFERENCE_SUNDAY = datetime(1970, 1, 4, tzinfo=UTC)


def find_missed_slots(
    runs: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=30),
    schedules: Mapping[str, Schedule] = SCHEDULES,
) -> DataFrame:
    """Return the slots in which a scheduled job never started. A slot is the interval between consecutive due times.

    Only fully elapsed slots that were due within the lookback window and after the job's first start are included.
    """
    slot_ranges = literal_rows(
        runs.sparkSession,
        [
            (kind, *_get_elapsed_slots(schedule, as_utc(as_of), lookback))
            for kind, schedule in schedules.items()
        ],
        "kind string, first_due timestamp, period bigint, n_slots bigint",
    )
    scheduled_runs = (
        runs.where(
            col("start_time").isNotNull() & col("dag_id").contains(SITE_SEPARATOR)
        )
        .withColumn("kind", substring_index("dag_id", SITE_SEPARATOR, 1))
        .join(broadcast(slot_ranges.where("n_slots > 0")), "kind")
        .withColumn("elapsed", unix_micros("start_time") - unix_micros("first_due"))
    )
    # collect_set is bounded to n_slots values per job, regardless of the number of runs.
    slot_index_expr = (
        "if(elapsed >= 0 and elapsed < n_slots * period, elapsed div period, null)"
    )
    slots_by_job = scheduled_runs.groupBy(
        "dag_id", "first_due", "period", "n_slots"
    ).agg(
        F.min("start_time").alias("first_start"),
        collect_set(expr(slot_index_expr)).alias("used"),
    )
    return (
        slots_by_job.withColumn(
            "slot", explode(expr("array_except(sequence(0L, n_slots - 1), used)"))
        )
        .withColumn(
            "due_at", expr("timestamp_micros(unix_micros(first_due) + slot * period)")
        )
        .where("due_at > first_start")
        .select("dag_id", "due_at")
    )


def find_premature_runs(
    runs: DataFrame, kind: str = "load_warehouse", upstream: str = "extract_rates"
) -> DataFrame:
    """Return runs of ``kind`` that started before their site's ``upstream`` job had succeeded on the same UTC day.

    ``last_needed_end`` is the end time of the latest upstream success on an earlier day, or null if there is none.
    """
    downstream_runs = runs.where(
        _is_job_kind(kind) & col("start_time").isNotNull()
    ).select(
        "id", _extract_site(kind), "start_time", to_date("start_time").alias("day")
    )
    successes = runs.where(
        _is_job_kind(upstream) & (col("state") == SUCCESS) & col("end_time").isNotNull()
    ).select(_extract_site(upstream), "end_time", to_date("end_time").alias("day"))
    # Pre-aggregate both inputs to one row per site and day so window partitions stay small for any number of runs.
    prior_days_window = (
        Window.partitionBy("site")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_end_times = (
        successes.unionByName(
            downstream_runs.select("site", "day"), allowMissingColumns=True
        )
        .groupBy("site", "day")
        .agg(F.min("end_time").alias("first_end"), F.max("end_time").alias("last_end"))
        .withColumn("last_needed_end", F.max("last_end").over(prior_days_window))
    )
    return (
        lookup(downstream_runs, daily_end_times, ["site", "day"])
        .where("first_end is null or first_end > start_time")
        .select("id", "site", "start_time", "last_needed_end")
    )


def _get_elapsed_slots(
    schedule: Schedule, as_of: datetime, lookback: timedelta
) -> tuple[datetime, int, int]:
    """Return the first due time in the lookback window, the period in microseconds and the elapsed slot count."""
    since = as_of - lookback
    first_due = since + (_REFERENCE_SUNDAY + schedule.offset - since) % schedule.period
    return first_due, to_micros(schedule.period), (as_of - first_due) // schedule.period


def _is_job_kind(kind: str) -> Column:
    return col("dag_id").startswith(kind + SITE_SEPARATOR)


def _extract_site(kind: str) -> Column:
    return substr("dag_id", lit(len(kind + SITE_SEPARATOR) + 1)).alias("site")
