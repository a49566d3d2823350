"""The six-hourly health check of job runs and table sizes, and the warehouse-wide table size audit."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from quayside.functions.numbers import size_label
from quayside.functions.times import as_utc, subtract_duration
from quayside.jobs.catalog import record_listed_tables
from quayside.plans import checks, runs, storage
from quayside.policy import RUN_LOOKBACK
from quayside.schemas import JOB_RUNS, QUALITY_CHECKS
from quayside.session import cached, run_in_parallel
from quayside.sources.sizes import measure_warehouse_tables
from quayside.warehouse import Load, Warehouse

log = logging.getLogger(__name__)


def monitor_health(
    warehouse: Warehouse, as_of: datetime, sizes: DataFrame | None = None
) -> Load:
    """Append check results for recent runs, table sizes and overall status. Also log the sizes.

    ``sizes`` comes from ``sources.sizes``; by default it covers the warehouse's own tables.
    Running again with the same ``as_of`` appends nothing and returns the same checks.
    """
    with cached(
        measure_warehouse_tables(warehouse) if sizes is None else sizes
    ) as table_sizes:
        checks_load, *_ = run_in_parallel(
            warehouse.spark,
            lambda: append_checks(warehouse, as_of, table_sizes),
            lambda: record_listed_tables(warehouse, table_sizes, as_of),
            lambda: _log_sizes(table_sizes),
        )
    return checks_load


def append_checks(
    warehouse: Warehouse, as_of: datetime, table_sizes: DataFrame | None = None
) -> Load:
    """Append check results for recent runs, optional ``table_sizes`` and overall status. Idempotent per ``as_of``."""
    recent_runs = warehouse.read(JOB_RUNS, since=subtract_duration(as_of, RUN_LOOKBACK))
    results = checks.run_checks(runs.summarise_recent_runs(recent_runs, as_of), as_of)
    if table_sizes is not None:
        results = results.unionByName(
            checks.size_checks(storage.filter_warehouse_tables(table_sizes), as_of)
        )
    with cached(results) as cached_results:
        # Without the select, Spark would flatten the nested unions and miss the cache.
        report = cached_results.select("*").unionByName(
            checks.overall_check(cached_results, as_of)
        )
        return warehouse.table(QUALITY_CHECKS).append(
            report, f"health at {as_utc(as_of).isoformat()}"
        )


def audit_table_sizes(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Measure all stored tables, then record statistics and a size check for those in the three warehouse layers.

    Returns ``full_name, row_count, size_bytes, status`` for each of these, plus an "ALL" row for the whole store.
    """
    table_sizes = measure_warehouse_tables(warehouse)
    size_checks = checks.size_checks(
        storage.filter_warehouse_tables(table_sizes), as_of
    )
    run_in_parallel(
        warehouse.spark,
        lambda: record_listed_tables(warehouse, table_sizes, as_of),
        lambda: warehouse.table(QUALITY_CHECKS).append(
            size_checks, f"census at {as_utc(as_of).isoformat()}"
        ),
    )
    stat_cols = ("row_count", "size_bytes")
    total = table_sizes.agg(
        lit(storage.STORE_TOTAL_LABEL), *(F.sum(name) for name in stat_cols)
    )
    report = (
        storage.filter_warehouse_tables(table_sizes)
        .select("full_name", *stat_cols)
        .union(total)
    )
    return report.join(
        size_checks.selectExpr("table_name as full_name", "status"), "full_name", "left"
    )


def _log_sizes(sizes: DataFrame) -> None:
    total = sizes.agg(zeroifnull(F.sum("size_bytes")).alias("size_bytes")).selectExpr(
        "0 as place", "'all tables' as full_name", "size_bytes"
    )
    report = total.unionByName(storage.get_largest_tables(sizes)).withColumn(
        "label", size_label(col("size_bytes"))
    )
    for row in sorted(report.collect()):
        log.info("Size of %s: %s", row.full_name, row.label)
