"""Enrich rows from a lookup table with an exact-key or as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per key, using null-safe key equality.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits
    skewed keys across tasks. Skew handling requires both sides to come directly from a shuffle.
    Null-safe join keys ensure this, even when ``lookup_df`` was just grouped by the same columns.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def lookup_as_of(
    df: DataFrame, series: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add the latest non-null ``value_col`` from ``series`` for each row's key, on or before its ``date_col``.

    ``series`` has one row per key and date. It is forward-filled over distinct dates only, so window size
    is bounded by the number of dates regardless of key skew. ``df`` is read twice.
    """
    combined = df.select(*keys, date_col).unionByName(
        series.select(*keys, date_col, value_col), allowMissingColumns=True
    )
    daily_values = combined.groupBy(*keys, date_col).agg(
        F.max(value_col).alias(value_col)
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = daily_values.withColumn(
        value_col, last(value_col, ignorenulls=True).over(window)
    )
    return lookup(df, forward_filled, [*keys, date_col])
