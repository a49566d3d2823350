"""Key-based merges: upsert and insert-if-not-exists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

INSERT, UPDATE = "insert", "update"


def target_col(column: str) -> Column:
    """Reference a column of the existing target row in an ``upsert`` condition."""
    return col(f"stored.{column}")


def source_col(column: str) -> Column:
    """Reference a column of the incoming source row in an ``upsert`` condition."""
    return col(f"incoming.{column}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Mapping[str, Column] | None = None,
    only_if: Column | None = None,
    flags: Mapping[str, Column] | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Return ``target`` with ``source`` merged in. ``keys`` must be unique and non-null in both.

    Matched rows are updated with every ``source`` column, including nulls. ``keep`` preserves a column's target
    value where its condition is true, and ``only_if`` restricts updates to rows that satisfy it. The added
    ``action`` column is "insert", "update", or null for unchanged rows. Each entry in ``flags`` adds a
    column with the result of its condition for inserted and updated rows. With
    ``changes_only``, only inserted and updated rows are returned.
    """
    keep = keep or {}
    stored = target.withColumn("_is_stored", lit(True)).alias("stored")
    incoming = source.withColumn("_is_incoming", lit(True)).alias("incoming")
    is_insert = col("_is_stored").isNull()
    is_update = (
        col("_is_incoming") if only_if is None else col("_is_incoming") & only_if
    )

    def merge_column(column: str) -> Column:
        if column in keys or column not in source.columns:
            return col(column)
        value = when(is_insert, source_col(column))
        if column in keep:
            value = value.when(keep[column], target_col(column))
        return (
            value.when(is_update, source_col(column))
            .otherwise(target_col(column))
            .alias(column)
        )

    merged = stored.join(
        incoming, list(keys), "right" if changes_only else "full"
    ).select(
        *(merge_column(column) for column in target.columns),
        when(is_insert, INSERT).when(is_update, UPDATE).alias("action"),
        *(
            when(is_insert | is_update, condition).alias(name)
            for name, condition in (flags or {}).items()
        ),
    )
    return merged.where("action is not null") if changes_only else merged


def anti_join_target(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``. With no keys nothing conflicts, so return all rows."""
    if not keys:
        return source
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")
