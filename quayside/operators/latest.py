"""Deduplicate to the latest row per key, or select the top N rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key, with the ``order`` and ``values`` columns of its latest row. Nulls sort first.

    ``summaries`` are additional aggregates over all of the key's rows. This is an aggregation, not a
    window, so each task shuffles at most one row per key.
    """
    latest = F.max(struct(*order, *values)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *summaries)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or per ``partition_by`` group, with a 1-based row number in ``place``.

    Each task applies the limit before the shuffle. For groups, Spark only does so when ``n``
    is at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    if not partition_by:
        # Only n rows reach the window. A dummy partition key avoids Spark's unpartitioned window warning.
        top_n = df.orderBy(*order).limit(n).withColumn("_group", explode(lit([0])))
        return top_rows(top_n, order, n, ["_group"]).drop("_group")
    row_number = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)
