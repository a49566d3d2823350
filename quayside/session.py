"""Spark session configuration, shared scratch storage and parallel execution of independent actions."""

import logging
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

REQUIRED_SETTINGS = {
    # Use UTC for date boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the INT96 default, this encoding has min/max statistics, so lookback filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins and partitioned writes rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Applied only if not already set on the session.
TUNING_SETTINGS = {
    # Writing daily partitions is slow even with few rows, so keep several tasks for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing three months of daily partitions on the driver is faster than scheduling a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Without this, a small cached aggregate keeps all shuffle partitions and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Called whenever a table is opened."""
    _set_active_session(spark)
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in TUNING_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def get_shared_folder(spark: SparkSession) -> str:
    """Return this session's directory under ``spark.checkpoint.dir``, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, waiting for all to finish before raising the first exception."""

    def run_action(action: Callable[[], Any]) -> Any:
        _set_active_session(spark)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    for additional_error in [
        error for future in futures if (error := future.exception())
    ][1:]:
        log.error(
            "Another of the parallel actions failed too", exc_info=additional_error
        )
    return [future.result() for future in futures]


def _set_active_session(spark: SparkSession) -> None:
    """Set the active session for the current thread.

    Without one, Spark compares plans using default settings, which causes cache misses.
    """
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
