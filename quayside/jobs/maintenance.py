"""Maintenance jobs: staging retention, production backfills and small-file compaction."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.jobs.load import merge_rates, upsert_indicators, upsert_rates
from quayside.operators.union import literal_rows
from quayside.plans import metrics, rates, staging
from quayside.policy import STAGING_RETENTION_DAYS
from quayside.schemas import (
    PROD_INDICATORS,
    PROD_METRICS,
    PROD_RATES,
    STAGED_INDICATORS,
    STAGED_RATES,
    TableSpec,
)
from quayside.session import materialise, run_in_parallel
from quayside.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

EXPIRING_TABLES = (STAGED_RATES, STAGED_INDICATORS)
REWRITTEN_TABLES = (*EXPIRING_TABLES, PROD_RATES, PROD_INDICATORS)


def purge_staging(
    warehouse: Warehouse,
    as_of: datetime,
    retention_days: int = STAGING_RETENTION_DAYS,
    specs: Sequence[TableSpec] = EXPIRING_TABLES,
) -> None:
    """Delete expired rows from staging tables. Partitions after the retention cutoff are not scanned.

    Replaced files are deleted if this process wrote them. Those from earlier runs are listed in the table's
    ``unused_folders``, and take up storage until the warehouse's owner removes them.
    """
    if retention_days < 0:
        raise ValueError("The retention can't be negative")
    cutoff = staging.get_retention_cutoff(as_of, retention_days)
    retained = staging.is_retained(as_of, retention_days)

    def purge_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        affected_days = table.days_of(table.read(until=cutoff).where(~retained))
        table.rewrite(lambda df: df.where(retained), affected_days)
        if unused := table.unused_folders():
            log.warning(
                "%s has %d unused folders; list_unused prints them",
                spec.full_name,
                len(unused),
            )

    run_in_parallel(warehouse.spark, *(partial(purge_table, spec) for spec in specs))


def load_and_purge(
    warehouse: Warehouse, as_of: datetime, retention_days: int = STAGING_RETENTION_DAYS
) -> DataFrame:
    """Upsert rates and indicators, purge staging, and report the sizes of the four tables before and after.

    ``rows_on_disk`` is ``rows_after`` plus the replaced and expired rows in the table's ``unused_folders``.
    """
    spark = warehouse.spark
    tables = [warehouse.table(spec) for spec in REWRITTEN_TABLES]
    sizes_before = run_in_parallel(spark, *(table.size for table in tables))
    run_in_parallel(
        spark,
        partial(upsert_rates, warehouse, as_of),
        partial(upsert_indicators, warehouse, as_of),
    )
    purge_staging(warehouse, as_of, retention_days)
    sizes_after = run_in_parallel(spark, *(table.size for table in tables))
    rows_on_disk = run_in_parallel(spark, *(table.rows_on_storage for table in tables))
    return literal_rows(
        spark,
        [
            (
                spec.name,
                old.row_count,
                new.row_count,
                n_rows,
                old.size_bytes,
                new.size_bytes,
            )
            for spec, old, new, n_rows in zip(
                REWRITTEN_TABLES, sizes_before, sizes_after, rows_on_disk, strict=True
            )
        ],
        "table_name string, rows_before long, rows_after long, rows_on_disk long, bytes_before long, bytes_after long",
    )


def backfill_rates(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Reconcile production rates with the full staging history, including late-arriving rows the daily load missed.

    Returns the applied corrections.
    """
    corrections = materialise(
        rates.find_corrections(warehouse.read(STAGED_RATES), warehouse.read(PROD_RATES))
    )
    merge_rates(warehouse, corrections, as_of)
    return corrections


def refresh_metrics(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Deduplicate metrics by name and recompute GDP per capita. Returns the rows along with their previous values."""
    table = warehouse.table(PROD_METRICS)
    with table.lock:
        refreshed = materialise(
            metrics.recompute_metrics(
                table.read(), warehouse.read(PROD_INDICATORS), as_of
            )
        )
        log.info(
            "%s now has %d rows",
            PROD_METRICS.full_name,
            table.rewrite(lambda _: refreshed).rows,
        )
    return refreshed


def compact(
    warehouse: Warehouse, spec: TableSpec, since: datetime | None = None
) -> Load:
    """Compact a table's small files. If it is partitioned, ``since`` limits this to partitions from that day on."""
    table = warehouse.table(spec)
    if spec.partitioning:
        return table.rewrite(
            table.clustered, table.days_of(table.read(since)) if since else None
        )
    return table.rewrite(lambda df: df.hint("rebalance"))
