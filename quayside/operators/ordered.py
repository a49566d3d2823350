"""Skew-resistant lag, rank and streak (gaps-and-islands) operators.

A plain window sorts all rows of a key in one task. These operators instead sample boundary rows
that range-partition the sort order into slices of similar size. Windows run within each slice, and
results that span a boundary are merged afterwards. The choice of boundaries only affects load
balancing: every row is processed, and results are exact.

Sampling takes one pass over the sort columns. If the input is expensive to compute, pass a cheaper
DataFrame with a similar distribution as ``cut_from``. All ordering is ascending with nulls first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.operators.lookup import lookup

# Default average slice size; can be overridden in the session config.
ROWS_PER_SLICE = 100_000
ROWS_PER_SLICE_CONF = "spark.quayside.rowsPerSlice"
# Caps the data sent to every task. Beyond ROWS_PER_SLICE * MAX_SLICE_BOUNDARIES rows, slices grow instead.
MAX_SLICE_BOUNDARIES = 65_535
_SEED = 7


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``value_cols``, or null for a key's first row.

    ``order_by`` must be unique within a key. Each boundary row ends its slice and is duplicated at
    the start of the next one, so a single shuffle is enough.
    """
    sliced = _with_slices(df, [*keys, *order_by])
    with_copies = sliced.withColumn(
        "_copy", explode(expr("if(_at_cut, array(0, 1), array(0))"))
    )
    slice_window = Window.partitionBy(*keys, col("_slice") + col("_copy")).orderBy(
        *order_by
    )
    lagged = with_copies.withColumn(
        "previous", lag(struct(*value_cols)).over(slice_window)
    )
    return lagged.where("_copy = 0").drop("_slice", "_at_cut", "_copy")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
    cut_from: DataFrame | None = None,
) -> DataFrame:
    """Add the rank column ``place``: 1 plus the count, or total ``weight``, of the key's preceding rows."""
    sliced = _with_slices(df, [*keys, *order_by], cut_from)
    row_weight = col(weight) if weight else lit(1)
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    offset_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )

    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(row_weight).alias("_total"))
    offsets = totals.select(
        *keys, "_slice", F.sum("_total").over(offset_window).alias("_offset")
    )
    # Safe to broadcast: each boundary splits at most one key, so there are at most MAX_SLICE_BOUNDARIES offsets.
    offsets = broadcast(offsets.where("_offset is not null"))

    with_offsets = lookup(
        sliced.withColumn("_before", F.sum(row_weight).over(slice_window)),
        offsets,
        [*keys, "_slice"],
    )
    return with_offsets.select(
        *df.columns, (zeroifnull("_offset") + zeroifnull("_before") + 1).alias("place")
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_streak: Column,
    count_conditions: Mapping[str, Column] | None = None,
    cut_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and streak of consecutive rows that satisfy ``in_streak``.

    ``first``, ``last`` and ``ended_by`` are structs of the ``order_by`` columns for the streak's first
    row, its last row and the row after it (null if there is none). ``length`` is the streak's row
    count, and each entry in ``count_conditions`` adds a count of its rows that match that condition.

    ``in_streak`` must never be null, and ``order_by`` must be unique within a key.
    """
    conditions = {"length": lit(True), **(count_conditions or {})}
    sliced = _with_slices(df, [*keys, *order_by], cut_from)
    sort_key = struct(*order_by)

    # A streak is identified by the non-matching row that ends it. A non-matching row is only kept
    # if it is first in its slice, since it may end a streak that began in an earlier slice.
    reverse_window = Window.partitionBy(*keys, "_slice").orderBy(*map(desc, order_by))
    running_frame = (Window.unboundedPreceding, 0)
    marked = sliced.withColumns(
        {
            "ended_by": last(when(~in_streak, sort_key), True).over(
                reverse_window.rowsBetween(*running_frame)
            ),
            "_opens_slice": lead("_slice").over(reverse_window).isNull(),
        }
    )
    segments = (
        marked.where(in_streak | col("_opens_slice"))
        .groupBy(*keys, "_slice", "ended_by")
        .agg(
            F.min(when(in_streak, sort_key)).alias("first"),
            F.max(when(in_streak, sort_key)).alias("last"),
            bool_or("_opens_slice").alias("_opens_slice"),
            *(
                count_if(in_streak & condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )

    # Only the two segments at the edges of each slice need merging; interior ones are complete streaks.
    segments = segments.withColumn(
        "_inside", expr("if(_opens_slice or ended_by is null, null, _slice)")
    )
    merge_window = Window.partitionBy(*keys, "_inside").orderBy(
        desc("_slice"), desc_nulls_first("ended_by")
    )
    return (
        segments.withColumn(
            "ended_by",
            last("ended_by", True).over(merge_window.rowsBetween(*running_frame)),
        )
        .where("length > 0")
        .groupBy(*keys, "_inside", "ended_by")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .drop("_inside")
    )


def _with_slices(
    df: DataFrame, order_by: Sequence[Column | str], cut_from: DataFrame | None = None
) -> DataFrame:
    """Add ``_slice`` (the number of boundaries before the row) and ``_at_cut`` (true for a boundary row)."""
    sort_cols = (
        col(column) if isinstance(column, str) else column for column in order_by
    )
    sort_key = struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(sort_cols))
    )
    rows_per_slice = int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_CONF, str(ROWS_PER_SLICE))
    )
    sampled = (
        (df if cut_from is None else cut_from)
        .select(sort_key.alias("cut"))
        .sample(1 / rows_per_slice, _SEED)
    )
    capped = sampled.orderBy(xxhash64("cut")).limit(MAX_SLICE_BOUNDARIES)
    # Collect the boundaries once so that every task, including retries, sees the same slices.
    collected = capped.agg(sort_array(collect_set("cut")).alias("cuts")).toArrow()
    boundaries = df.sparkSession.createDataFrame(collected).scalar()

    # Unroll the binary search so that it stays in generated code.
    sliced = df.withColumns({"_position": sort_key, "_slice": lit(0)})
    slice_index = col("_slice")
    for power in reversed(range(len(collected["cuts"][0]).bit_length() or 1)):
        is_past_boundary = get(boundaries, slice_index + (2**power - 1)) < col(
            "_position"
        )
        sliced = sliced.withColumn(
            "_slice",
            when(is_past_boundary, slice_index + 2**power).otherwise(slice_index),
        )
    return sliced.withColumn(
        "_at_cut", get(boundaries, slice_index) == col("_position")
    ).drop("_position")
