"""Build quality checks from job run and table size metrics, and report on check history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    format_string,
    lit,
    when,
)

from quayside.functions.numbers import size_label
from quayside.functions.times import timestamp_literal
from quayside.operators.latest import latest_per_key, top_rows
from quayside.operators.ordered import find_streaks
from quayside.policy import FAIL, PASS, SUCCESS, TABLE_SIZE_WARNING_BYTES, WARN

CHECK_KEYS = ["check_name", "table_name"]


def run_checks(run_health: DataFrame, as_of: datetime) -> DataFrame:
    """Build one check result per job and state. The success state passes; any other state warns."""
    return _as_checks(
        run_health,
        name=concat(lit("dag_health_"), "dag_id"),
        table=lit("pipeline_runs"),
        passed=col("state") == SUCCESS,
        message=format_string(
            "%d runs, avg %ss", "run_count", col("avg_duration").cast("string")
        ),
        as_of=as_of,
    )


def size_checks(
    tables: DataFrame, as_of: datetime, threshold_bytes: int = TABLE_SIZE_WARNING_BYTES
) -> DataFrame:
    """Build one check result per table, warning at or above ``threshold_bytes``."""
    return _as_checks(
        tables,
        name=concat(lit("table_size_"), "full_name"),
        table=col("full_name"),
        passed=col("size_bytes") < threshold_bytes,
        message=concat(lit("Size: "), size_label(col("size_bytes"))),
        as_of=as_of,
    )


def overall_check(checks: DataFrame, as_of: datetime) -> DataFrame:
    """Roll up ``checks`` into a single result that passes if they all passed or the input is empty."""
    return _as_checks(
        count_results(checks),
        name=lit("overall_pipeline_health"),
        table=lit("ALL"),
        passed=col("passed") == col("total"),
        message=format_string("Health check: %d/%d passed", "passed", "total"),
        as_of=as_of,
    )


def count_results(checks: DataFrame) -> DataFrame:
    """Return a single row with the total, pass and warning counts."""
    return checks.agg(
        count("*").alias("total"),
        count_if(col("status") == PASS).alias("passed"),
        count_if(col("status") == WARN).alias("warnings"),
    )


def filter_by_status(
    checks: DataFrame, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Filter results to the given statuses, or return all results if ``statuses`` is ``None``."""
    return checks if statuses is None else checks.where(col("status").isin(*statuses))


def latest_results(checks: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` latest results, with their rank in ``place``."""
    return top_rows(checks, [desc_nulls_last("checked_at"), "id"], n)


def status_summary(checks: DataFrame) -> DataFrame:
    """Return each check's latest result, its total and non-passing counts, and when it last passed."""
    return latest_per_key(
        checks,
        keys=CHECK_KEYS,
        order=["checked_at", "id"],
        values=["status", "message"],
        summaries=[
            count("*").alias("n_results"),
            count_if(_is_not_passing()).alias("n_bad"),
            F.max(when(~_is_not_passing(), col("checked_at"))).alias("last_pass_at"),
        ],
    ).drop("id")


def find_incidents(checks: DataFrame) -> DataFrame:
    """Group each check's consecutive non-passing results into incidents, each resolved by the next pass."""
    timestamped = checks.where("checked_at is not null")
    return find_streaks(
        timestamped,
        CHECK_KEYS,
        ["checked_at", "id"],
        _is_not_passing(),
        {"n_fail": col("status") == FAIL},
    ).selectExpr(
        "first.id as first_id",
        *CHECK_KEYS,
        "first.checked_at as opened_at",
        "length as n_results",
        "n_fail",
        "ended_by.checked_at as resolved_at",
    )


def frequent_failures(checks: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the check names that each account for at least ``min_percent`` of all non-passing results.

    Partial aggregation shuffles only one row per name and task, so exact counts are cheap enough.
    """
    non_passing = checks.where(_is_not_passing())
    return (
        non_passing.groupBy("check_name")
        .agg(count("*").alias("n_bad"))
        .withColumn("total_bad", non_passing.agg(count("*")).scalar())
        .where(col("n_bad") * 100 >= col("total_bad") * min_percent)
    )


def _is_not_passing() -> Column:
    return col("status") != PASS


def _as_checks(
    df: DataFrame,
    name: Column,
    table: Column,
    passed: Column,
    message: Column,
    as_of: datetime,
) -> DataFrame:
    return df.select(
        name.alias("check_name"),
        table.alias("table_name"),
        when(passed, PASS).otherwise(WARN).alias("status"),
        message.alias("message"),
        timestamp_literal(as_of).alias("checked_at"),
    )
