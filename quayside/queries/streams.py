"""Run each streaming job on exported files in a scratch warehouse and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.bootstrap import create_scratch_warehouse
from quayside.plans import runs
from quayside.queries import AS_OF
from quayside.queries.countries import COUNTRY_COLUMNS
from quayside.queries.landing import INDICATOR_COLUMNS, RATE_COLUMNS
from quayside.queries.trial_runs import PROD_RATE_COLUMNS
from quayside.schemas import (
    CHECK_BOARD,
    DAILY_RUN_TOTALS,
    FX_PAYLOADS,
    INDICATOR_PAGES,
    JOB_RUNS,
    PROD_INDICATORS,
    PROD_RATES,
    QUALITY_CHECKS,
    STAGED_INDICATORS,
    STAGED_RATES,
)
from quayside.sources.tables import stream_table
from quayside.streaming.boards import follow_checks, follow_runs
from quayside.streaming.ingest import ingest_indicators, ingest_rates
from quayside.streaming.upserts import follow_indicators, follow_rates


def stream_rates_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream landed rate documents into staging and return the staged rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_rates(
        warehouse, stream_table(spark, data_dir, FX_PAYLOADS), as_of
    ).awaitTermination()
    return warehouse.read(STAGED_RATES).select(*RATE_COLUMNS)


def stream_indicators_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream landed indicator pages into staging and return the staged rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_indicators(
        warehouse, stream_table(spark, data_dir, INDICATOR_PAGES), as_of
    ).awaitTermination()
    return warehouse.read(STAGED_INDICATORS).select(*INDICATOR_COLUMNS)


def stream_rates_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert a stream of staged rates into production and return the production rates."""
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROD_RATES])
    follow_rates(
        warehouse, stream_table(spark, data_dir, STAGED_RATES), as_of
    ).awaitTermination()
    return warehouse.read(PROD_RATES).select(*PROD_RATE_COLUMNS)


def stream_indicators_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert a stream of staged indicators into production and return the production indicators."""
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROD_INDICATORS])
    follow_indicators(
        warehouse, stream_table(spark, data_dir, STAGED_INDICATORS), as_of
    ).awaitTermination()
    return warehouse.read(PROD_INDICATORS).select(*COUNTRY_COLUMNS, "loaded_at")


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log stream and return the run count, failure count and mean duration per job and day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    follow_runs(warehouse, stream_table(spark, data_dir, JOB_RUNS)).awaitTermination()
    return runs.build_daily_health_report(warehouse.read(DAILY_RUN_TOTALS))


def stream_check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quality check results into the check status table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    follow_checks(
        warehouse, stream_table(spark, data_dir, QUALITY_CHECKS)
    ).awaitTermination()
    return warehouse.read(CHECK_BOARD)
