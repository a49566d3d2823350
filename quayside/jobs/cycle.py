"""Run all jobs in dependency order."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.functions.times import as_utc
from quayside.jobs.bootstrap import bootstrap
from quayside.jobs.extract import extract_new_files, extract_rates
from quayside.jobs.intake import INDICATORS, RATES, ExtractionResult, Feed
from quayside.jobs.load import load_table, load_warehouse
from quayside.jobs.monitor import monitor_health
from quayside.jobs.progress import Progress, Stopped
from quayside.schemas import PROD_RATES, TABLE_FILES
from quayside.session import run_in_parallel
from quayside.sources.sizes import get_table_sizes
from quayside.sources.tables import has_table
from quayside.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = (
    "extract_rates",
    "extract_indicators",
    "upsert_rates",
    "upsert_indicators",
    "derive_metrics",
    "update_catalog",
    "monitor_health",
)


def run_cycle(
    warehouse: Warehouse,
    landing: str,
    as_of: datetime,
    stop_after: str | None = None,
    judge_batches: bool = True,
) -> bool:
    """Extract both feeds from the ``landing`` location, load production and run warehouse health checks.

    Rerunning with the same ``as_of`` skips completed steps, and an interrupted step is safe to retry.
    ``stop_after`` pauses the cycle once the named step in ``STEPS`` and any concurrent steps have
    finished. Returns whether the cycle completed without pausing.

    With ``judge_batches``, each extracted batch is logged as a run for monitoring, and if all new batches
    of a feed failed, the cycle raises ``ExtractionFailed`` after its last step.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {', '.join(STEPS)}")
    spark = warehouse.spark
    progress = Progress(
        spark,
        f"{warehouse.location}/_cycles/{as_utc(as_of):%Y%m%dT%H%M%S.%f}",
        stop_after,
    )

    def extract_feed(feed: Feed) -> ExtractionResult:
        step = partial(
            extract_new_files,
            warehouse,
            feed,
            landing,
            as_of,
            log_batches=judge_batches,
        )
        return ExtractionResult(*progress.once(feed.job, step))

    def run_health_checks() -> int:
        sizes = (
            get_table_sizes(spark, landing)
            if has_table(spark, landing, TABLE_FILES)
            else None
        )
        return monitor_health(warehouse, as_of, sizes).rows

    bootstrap(warehouse)
    try:
        rates, indicators = run_in_parallel(
            spark, partial(extract_feed, RATES), partial(extract_feed, INDICATORS)
        )
        # Checkpoint the row counts so that a resumed load doesn't have to recount staging for its statistics.
        warehouse.row_counts.update(
            progress.once("row_counts", warehouse.row_counts.copy)
        )
        load_warehouse(warehouse, as_of, progress)
        progress.once("monitor_health", run_health_checks)
    except Stopped:
        log.info(
            "Paused after %s; start again with the same as_of to go on", stop_after
        )
        return False
    if judge_batches:
        rates.raise_if_failed(RATES)
        indicators.raise_if_failed(INDICATORS)
    return True


def run_rates_day(warehouse: Warehouse, payloads: DataFrame, as_of: datetime) -> None:
    """Run the daily rates pipeline: stage new documents, then load production from the staging lookback window."""
    extract_rates(warehouse, payloads, as_of)
    load_table(warehouse, PROD_RATES, as_of)
