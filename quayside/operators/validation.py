"""Data quality checks that return results as rows, so they can be stored, joined and counted at scale."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)

from quayside.functions.times import timestamp_literal, is_recent, to_micros, parse_time

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
Rules = Mapping[str, Column]


def violated_rules(rules: Rules) -> Column:
    """Return the names of the rules that a row violates, in rule order."""
    return array_compact(_evaluate_rules(rules))


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row violates, or null if there is none."""
    return coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items()),
        lit(None).cast("string"),
    )


def find_violations(
    df: DataFrame, id_cols: Sequence[str], rules: Rules, rule_col: str
) -> DataFrame:
    """Return one row per violation, with the input row's ``id_cols`` and the rule name in ``rule_col``."""
    return df.select(*id_cols, explode(_evaluate_rules(rules)).alias(rule_col)).where(
        col(rule_col).isNotNull()
    )


def find_null_fields(
    df: DataFrame, id_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and required ``field`` that is null or missing from the schema.

    Empty strings are not treated as null.
    """
    rules = {
        name: col(name).isNull() if name in df.columns else lit(True)
        for name in required_cols
    }
    return find_violations(df, id_cols, rules, "field")


def validate_batches(
    df: DataFrame, batch_col: str, id_col: str, valid: Column
) -> DataFrame:
    """Return one row per batch, marked ``accepted`` only if none of its inputs are invalid."""
    return (
        df.groupBy(batch_col)
        .agg(
            count("*").alias("n_inputs"),
            count_if(~valid).alias("n_invalid"),
            F.min(when(~valid, col(id_col))).alias("first_invalid_id"),
        )
        .withColumn("accepted", col("n_invalid") == 0)
    )


def check_freshness(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    max_age: timedelta,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest timestamp, overall or ``per`` group, and whether it is at most ``max_age`` old.

    ``time_col`` may hold timestamps or timestamp strings. Data with no timestamps is considered stale.
    """
    timestamp = (
        parse_time(col(time_col))
        if dict(df.dtypes)[time_col] == "string"
        else col(time_col).cast("timestamp")
    )
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("latest_ts")
    return (
        df.groupBy(*per)
        .agg(F.max(timestamp).alias("latest_ts"))
        .withColumns(
            {
                "age_seconds": (age_micros.cast("decimal(20,0)") / 1_000_000).cast(
                    "decimal(20,6)"
                ),
                "is_fresh": coalesce(age_micros <= to_micros(max_age), lit(False)),
            }
        )
    )


def recent_row_count(
    df: DataFrame, time_col: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return a single row with the row count in the lookback window and a ``has_data`` flag."""
    recent = df.where(is_recent(time_col, as_of, lookback))
    return recent.selectExpr("count(*) as recent_rows", "count(*) > 0 as has_data")


def _evaluate_rules(rules: Rules) -> Column:
    return array(*(when(is_violated, name) for name, is_violated in rules.items()))
