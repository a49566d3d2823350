"""Record each table's row count and size in bytes over time."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.functions.times import as_utc
from quayside.operators.union import literal_rows
from quayside.plans import storage
from quayside.schemas import TABLE_STATS, TableSpec
from quayside.session import run_in_parallel
from quayside.warehouse import Load, Warehouse

log = logging.getLogger(__name__)


def record_statistics(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    as_of: datetime,
    rows_loaded: Mapping[TableSpec, int] | None = None,
) -> None:
    """Record statistics for the given tables, including the number of rows a job just loaded into each.

    A failure to measure one table is logged and doesn't block the others.
    """

    def collect_stats(spec: TableSpec) -> tuple | None:
        try:
            size = warehouse.table(spec).size(recount=False)
        except Exception:
            log.exception("Could not measure %s", spec.full_name)
            return None
        n_loaded = (rows_loaded or {}).get(spec)
        return (
            None,
            spec.layer,
            spec.name,
            size.row_count,
            size.size_bytes,
            as_utc(as_of),
            n_loaded,
        )

    stats = run_in_parallel(
        warehouse.spark, *(partial(collect_stats, spec) for spec in specs)
    )
    stats_df = literal_rows(warehouse.spark, filter(None, stats), TABLE_STATS.ddl)
    warehouse.table(TABLE_STATS).append(stats_df)


def record_listed_tables(
    warehouse: Warehouse, table_sizes: DataFrame, as_of: datetime
) -> Load:
    """Record a snapshot of every warehouse table in ``table_sizes``, once per ``as_of``."""
    label = f"listing at {as_utc(as_of).isoformat()}"
    return warehouse.table(TABLE_STATS).append(
        storage.build_snapshots(table_sizes, as_of), label
    )
