"""Merge rows into a warehouse table, writing only the affected date partitions or only the changed rows."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from quayside.operators.merge import INSERT, UPDATE, upsert
from quayside.session import cached
from quayside.warehouse.table import Counts, Load, Table

log = logging.getLogger(__name__)

# Up to this many date partitions, writing one file per task to each is cheaper than an extra shuffle.
FEW_DAYS_THRESHOLD = 6
# After this many patches, the next upsert compacts them by rewriting the table.
PATCHES_PER_REWRITE = 50


def merge_into(
    table: Table,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    label: str | None = None,
    counts: Counts = None,
) -> Load:
    """Write ``merge_fn(target_df, source_df)``. A date-partitioned table's key must determine the partition."""
    if table.spec.partitioning is None:
        return table.rewrite(
            lambda target_df: merge_fn(target_df, source_df), label=label, counts=counts
        )

    with cached(source_df):
        partition_dates = table.days_of(source_df)

        def apply_merge(target_df: DataFrame) -> DataFrame:
            return (
                table.clustered(merge_fn(target_df, source_df))
                if len(partition_dates) > FEW_DAYS_THRESHOLD
                else merge_fn(target_df, source_df)
            )

        return table.rewrite(apply_merge, partition_dates, label, counts)


def upsert_into(
    table: Table,
    source_df: DataFrame,
    keep: Mapping[str, Column] | None = None,
    only_if: Column | None = None,
    flags: Mapping[str, Column] | None = None,
    as_patch: bool = False,
) -> Load:
    """Upsert rows on the table's key. The result includes counts of "inserted", "updated" and flagged rows.

    Use ``as_patch`` for small updates to a table declared as ``patched``, so only the changed rows are written.
    """
    action = col("action")
    count_conditions = {"inserted": action == INSERT, "updated": action == UPDATE} | {
        name: col(name) for name in flags or {}
    }
    counts = {name: count_if(condition) for name, condition in count_conditions.items()}
    merge_fn = partial(
        upsert, keys=table.spec.key, keep=keep, only_if=only_if, flags=flags
    )
    with table.lock:
        if (
            as_patch
            and table.spec.patched
            and 0 < len(table.write_folders()) <= PATCHES_PER_REWRITE
        ):
            result = table.append(
                merge_fn(table.read(), source_df, changes_only=True), counts=counts
            )
        else:
            result = merge_into(table, source_df, merge_fn, counts=counts)
    log.info(
        "%s: %d rows inserted, %d updated",
        table.spec.full_name,
        result.counts["inserted"],
        result.counts["updated"],
    )
    return result
