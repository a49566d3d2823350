"""Run each batch job on a scratch copy of the data and return its output."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, to_date, zeroifnull

from quayside.functions.times import subtract_duration, timestamp_literal
from quayside.jobs import extract, maintenance
from quayside.jobs.bootstrap import bootstrap, create_scratch_warehouse
from quayside.jobs.bulk_write import TableExistsError, write_table
from quayside.jobs.catalog import record_listed_tables
from quayside.jobs.checked_import import TARGETS, import_export
from quayside.jobs.cycle import run_cycle, run_rates_day
from quayside.jobs.intake import INDICATORS, RATES
from quayside.jobs.load import (
    LOADED_TABLES,
    derive_metrics,
    load_table,
    load_warehouse,
    upsert_indicators,
    upsert_rates,
)
from quayside.jobs.monitor import append_checks, monitor_health, audit_table_sizes
from quayside.jobs.run_log import log_runs
from quayside.operators.conform import rejected_rows
from quayside.operators.lookup import lookup
from quayside.operators.union import literal_rows, union_all
from quayside.plans import metrics, rates, staging, storage
from quayside.policy import PASS, RUN_LOOKBACK, STAGING_RETENTION_DAYS, SUCCESS
from quayside.queries import AS_OF
from quayside.queries.countries import COUNTRY_COLUMNS, METRIC_COLUMNS
from quayside.queries.landing import INDICATOR_COLUMNS, RATE_COLUMNS
from quayside.schemas import (
    CORE_TABLES,
    FX_PAYLOADS,
    INDICATOR_PAGES,
    JOB_RUNS,
    LANDED_FILES,
    MONITORING,
    PROD_INDICATORS,
    PROD_METRICS,
    PROD_RATES,
    QUALITY_CHECKS,
    REJECTED_RATES,
    STAGED_CSV_ROWS,
    STAGED_INDICATORS,
    STAGED_RATES,
    STAGED_USERS,
    STAGING,
    TABLE_FILES,
    TABLE_STATS,
    TableSpec,
)
from quayside.session import materialise, run_in_parallel
from quayside.sources.rate_documents import validate_entries, parse_documents
from quayside.sources.sizes import get_table_sizes
from quayside.sources.tables import read_landed, read_table
from quayside.sources.user_files import USER_FIELDS
from quayside.warehouse import Warehouse

PROD_RATE_COLUMNS = (*rates.PAIR_DAY_KEY, "rate", "loaded_at")

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    STAGED_RATES: "rate",
    STAGED_INDICATORS: "value",
    PROD_RATES: "rate",
    PROD_INDICATORS: "gdp_usd",
    PROD_METRICS: "metric_value",
}


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse twice to simulate a restart and return each table's row count and ID range."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    bootstrap(warehouse, data_dir)
    bootstrap(warehouse, data_dir)
    tables = {spec: warehouse.read(spec) for spec in CORE_TABLES}
    return storage.summarise_tables(
        tables, F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )


def rates_extract_to_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily rate extraction and return the staged rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.extract_rates(warehouse, read_landed(spark, data_dir, FX_PAYLOADS), as_of)
    return warehouse.read(STAGED_RATES).select(*RATE_COLUMNS)


def rate_rows_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Quarantine invalid rate documents and entries, and return the rejected entries from valid documents."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    validated_df = validate_entries(
        parse_documents(read_landed(spark, data_dir, FX_PAYLOADS)), as_of
    )
    warehouse.table(REJECTED_RATES).append(rejected_rows(validated_df, as_of))
    rejected_df = warehouse.read(REJECTED_RATES).where("target_currency is not null")
    return rejected_df.select("payload_id", *rates.PAIR_KEY, "reason")


def indicators_extract_to_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the weekly indicator extraction and return the staged rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.extract_indicators(
        warehouse, read_landed(spark, data_dir, INDICATOR_PAGES), as_of
    )
    return warehouse.read(STAGED_INDICATORS).select(*INDICATOR_COLUMNS)


def users_extract_to_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract the landed user files and return the staged users."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.extract_users(warehouse, read_landed(spark, data_dir, LANDED_FILES), as_of)
    return warehouse.read(STAGED_USERS).select(
        "file_id",
        "record_no",
        "user_id",
        *USER_FIELDS,
        "extraction_timestamp",
        "raw_response",
    )


def csv_files_to_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract the landed CSV files and return the staged records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.extract_csv_files(
        warehouse, read_landed(spark, data_dir, LANDED_FILES), as_of
    )
    return warehouse.read(STAGED_CSV_ROWS).select(
        "file_id", "row_number", "filename", "row_data", "source", "ingestion_timestamp"
    )


def rates_warehouse_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the recent closing rates and return the updated production rates."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=[STAGED_RATES, PROD_RATES]
    )
    load_table(warehouse, PROD_RATES, as_of)
    return warehouse.read(PROD_RATES).select(*PROD_RATE_COLUMNS)


def indicators_warehouse_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the staged indicators and return the updated production indicators."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=[STAGED_INDICATORS, PROD_INDICATORS]
    )
    load_table(warehouse, PROD_INDICATORS, as_of)
    return warehouse.read(PROD_INDICATORS).select(*COUNTRY_COLUMNS, "loaded_at")


def derived_metrics_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert missing GDP per capita metrics and return the updated metrics table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=[PROD_METRICS], attach=[PROD_INDICATORS]
    )
    load_table(warehouse, PROD_METRICS, as_of)
    return warehouse.read(PROD_METRICS).selectExpr(*METRIC_COLUMNS)


def warehouse_transform_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full daily load and return change counts and control totals for each of the five tables."""
    warehouse = create_scratch_warehouse(spark, data_dir, attach=LOADED_TABLES)
    report = load_warehouse(warehouse, as_of)
    load_stats_df = literal_rows(
        spark,
        [(name, has_data, 0, 0) for name, has_data in report.has_data.items()]
        + [
            (name, None, counts["inserted"], counts["updated"])
            for name, counts in report.changes.items()
        ],
        "table_name string, has_data boolean, inserted bigint, updated bigint",
    )
    return load_stats_df.join(
        _compute_control_totals(warehouse, LOADED_TABLES), "table_name"
    )


def rates_landing_to_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract landed rates into an empty staging table, upsert them and return the production rates."""
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROD_RATES])
    extract.extract_rates(warehouse, read_landed(spark, data_dir, FX_PAYLOADS), as_of)
    upsert_rates(warehouse, as_of)
    return warehouse.read(PROD_RATES).select(*PROD_RATE_COLUMNS)


def rates_next_day_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the rate pipeline on two consecutive days and return the production rates.

    The first run receives only batches that had fully landed a day before ``as_of``; the second receives all batches.
    ``first_rate`` is a key's rate after the first run, and ``n_staged`` is its staged row count after the second.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[PROD_RATES])
    yesterday = subtract_duration(as_of, timedelta(days=1))
    payloads_df = read_landed(spark, data_dir, FX_PAYLOADS)
    pending_batches_df = (
        payloads_df.where(col("fetched_at") > timestamp_literal(yesterday))
        .select("batch_id")
        .distinct()
    )
    run_rates_day(
        warehouse,
        payloads_df.join(pending_batches_df, "batch_id", "left_anti"),
        yesterday,
    )
    first_day_df = materialise(
        warehouse.read(PROD_RATES).selectExpr(*rates.PAIR_DAY_KEY, "rate as first_rate")
    )
    run_rates_day(warehouse, payloads_df, as_of)

    effective_date = to_date("extraction_timestamp").alias("effective_date")
    staged_counts_df = (
        warehouse.read(STAGED_RATES).groupBy(*rates.PAIR_KEY, effective_date).count()
    )
    result_df = (
        warehouse.read(PROD_RATES)
        .join(first_day_df, rates.PAIR_DAY_KEY, "left")
        .join(staged_counts_df, rates.PAIR_DAY_KEY, "left")
    )
    return result_df.select(
        *PROD_RATE_COLUMNS, "first_rate", zeroifnull("count").alias("n_staged")
    )


def extractions_logged_and_monitored(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract both feeds, log each batch as a run and return the batches with their health check statuses."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feeds = (RATES, INDICATORS)
    extract_feed = partial(
        extract.extract_new_files,
        warehouse,
        landing=data_dir,
        as_of=as_of,
        log_batches=True,
    )
    run_in_parallel(spark, *(partial(extract_feed, feed) for feed in feeds))
    checks_df = warehouse.table(QUALITY_CHECKS).read_load(
        append_checks(warehouse, as_of)
    )

    # A job has one check for its successful runs and one for its failed runs.
    batches_df = union_all(
        warehouse.read(feed.control.batches).withColumn("dag_id", lit(feed.job))
        for feed in feeds
    )
    matches_job = col("check_name") == concat(lit("dag_health_"), "dag_id")
    matches_state = (col("status") == PASS) == (col("state") == SUCCESS)
    overall_status = (
        checks_df.where(col("table_name") == storage.STORE_TOTAL_LABEL)
        .select("status")
        .scalar()
    )
    batch_status_df = batches_df.join(
        checks_df, matches_job & matches_state, "left"
    ).selectExpr(
        "dag_id",
        "batch_id as run_id",
        "state",
        "start_time",
        "n_inputs",
        "rows_staged",
        "status as check_status",
    )
    return batch_status_df.withColumn("overall_status", overall_status)


def export_checked_import(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Import both exports and return each line's outcome with the resulting production value for its key."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=list(TARGETS.values()))

    def run_import(export: TableSpec, target: TableSpec) -> DataFrame:
        outcomes_df = import_export(
            warehouse, read_table(spark, data_dir, export), target, as_of
        )
        stored_value = (
            col(CONTROL_COLUMNS[target]).cast("decimal(38,8)").alias("stored_value")
        )
        joined_df = lookup(
            outcomes_df,
            warehouse.read(target).select(*target.key, stored_value),
            target.key,
        )
        return joined_df.select(
            lit(export.name).alias("table_name"), "line_id", "outcome", "stored_value"
        )

    return union_all(
        run_in_parallel(
            spark, *(partial(run_import, *spec_pair) for spec_pair in TARGETS.items())
        )
    )


def indicators_landing_to_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the indicator pipeline starting with empty staging and return each country-year with its GDP per capita."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=[PROD_METRICS], attach=[PROD_INDICATORS]
    )
    previous_max_id = warehouse.table(PROD_METRICS).last_id()
    extract.extract_indicators(
        warehouse, read_landed(spark, data_dir, INDICATOR_PAGES), as_of
    )
    upsert_indicators(warehouse, as_of)
    derive_metrics(warehouse, as_of)
    is_new = coalesce(col("metric_id") > previous_max_id, lit(False))
    countries_df = metrics.with_stored_gdp_per_capita(
        warehouse.read(PROD_INDICATORS), warehouse.read(PROD_METRICS)
    )
    return countries_df.select(
        *COUNTRY_COLUMNS, "gdp_per_capita", is_new.alias("metric_inserted")
    )


def monitoring_health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the monitoring job and return the check results it appended."""
    warehouse = create_scratch_warehouse(spark, data_dir, attach=[JOB_RUNS])
    checks_load = monitor_health(warehouse, as_of, get_table_sizes(spark, data_dir))
    return warehouse.table(QUALITY_CHECKS).read_load(checks_load).drop("id")


def full_cycle_with_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full cycle, restarting after the rate upsert, and return each table's row count before and after."""
    modified_tables = (*LOADED_TABLES, QUALITY_CHECKS)
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=[*modified_tables, JOB_RUNS]
    )
    before_df = storage.summarise_tables(
        {spec: read_table(spark, data_dir, spec) for spec in modified_tables}
    )
    run_cycle(
        warehouse, data_dir, as_of, stop_after="upsert_rates", judge_batches=False
    )
    run_cycle(
        Warehouse(spark, warehouse.location), data_dir, as_of, judge_batches=False
    )
    after_df = _compute_control_totals(warehouse, modified_tables)
    return before_df.selectExpr("table_name", "row_count as rows_before").join(
        after_df, "table_name"
    )


def run_log_append(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Seed the run log with its state a week before ``as_of``, replay the remaining runs and return the log."""
    runs_df = read_table(spark, data_dir, JOB_RUNS)
    was_logged = coalesce(
        col("recorded_at") <= timestamp_literal(subtract_duration(as_of, RUN_LOOKBACK)),
        lit(False),
    )
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.table(JOB_RUNS).append(runs_df.where(was_logged))
    log_runs(warehouse, runs_df.where(~was_logged), as_of)
    return warehouse.read(JOB_RUNS)


def table_stats_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Record the row count and size of each listed warehouse table and return the updated statistics history."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[TABLE_STATS])
    previous_max_id = warehouse.table(TABLE_STATS).last_id()
    record_listed_tables(warehouse, get_table_sizes(spark, data_dir), as_of)
    return warehouse.read(TABLE_STATS).select(
        *storage.TABLE_KEY,
        "row_count",
        "table_size_bytes",
        "recorded_at",
        (col("id") > previous_max_id).alias("is_new"),
    )


def table_bulk_write(
    spark: SparkSession,
    data_dir: str,
    modes: Sequence[str] = ("fail", "append", "fail", "replace"),
) -> DataFrame:
    """Write the staged indicators to a new table using each mode in turn and return its state after each attempt."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    target = (STAGING, "indicators_copy")
    source_df = read_table(spark, data_dir, STAGED_INDICATORS)

    def attempt_write(attempt: int, mode: str) -> tuple:
        try:
            was_rejected, rows_written = False, write_table(
                warehouse, *target, source_df, mode
            )
        except TableExistsError:
            was_rejected, rows_written = True, 0
        target_df = warehouse.table_named(*target).read()
        return (
            attempt,
            mode,
            was_rejected,
            rows_written,
            *target_df.agg(count("*"), F.sum("value")).first(),
        )

    return literal_rows(
        spark,
        [attempt_write(attempt, mode) for attempt, mode in enumerate(modes, start=1)],
        "attempt int, mode string, refused boolean, rows_written bigint, rows_after bigint, value_sum decimal(38,4)",
    )


def staging_partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rates partitioned by day and return the table's daily control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[STAGED_RATES])
    return staging.compute_daily_control_totals(warehouse.read(STAGED_RATES))


def staging_retention_purge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    retention_days: int = STAGING_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired staging rows and return a summary of retained and purged rows per table and day."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=maintenance.EXPIRING_TABLES
    )
    is_expired = ~staging.is_retained(as_of, retention_days)
    expired_by_table = {
        spec: warehouse.read(spec).where(is_expired)
        for spec in maintenance.EXPIRING_TABLES
    }
    maintenance.purge_staging(warehouse, as_of, retention_days)
    return union_all(
        staging.summarise_retention(
            warehouse.read(spec), purged_df, CONTROL_COLUMNS[spec]
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec, purged_df in expired_by_table.items()
    )


def warehouse_space_reclaim(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    retention_days: int = STAGING_RETENTION_DAYS,
) -> DataFrame:
    """Copy four tables, run the upserts and purge, and return each table's row count and size before and after."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=maintenance.REWRITTEN_TABLES
    )
    stats_df = maintenance.load_and_purge(warehouse, as_of, retention_days).drop(
        "rows_after"
    )
    return stats_df.join(
        _compute_control_totals(warehouse, maintenance.REWRITTEN_TABLES), "table_name"
    ).select(
        "table_name",
        "rows_before",
        "rows_after",
        "value_sum",
        "rows_on_disk",
        "bytes_before",
        "bytes_after",
    )


def warehouse_size_census(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bootstrap a warehouse, bulk-write two additional tables and return the table size audit."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: bootstrap(warehouse, data_dir),
        lambda: write_table(
            warehouse,
            MONITORING,
            "file_listing",
            read_table(spark, data_dir, TABLE_FILES),
        ),
        lambda: write_table(
            warehouse,
            "scratch",
            "indicators_copy",
            read_table(spark, data_dir, PROD_INDICATORS),
        ),
    )
    return audit_table_sizes(Warehouse(spark, warehouse.location), as_of)


def rates_history_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the production rates from the full staging history and return the changes."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=[STAGED_RATES, PROD_RATES]
    )
    return maintenance.backfill_rates(warehouse, as_of).selectExpr(
        *rates.PAIR_DAY_KEY, "action", "old_rate", "rate as new_rate", "id as staged_id"
    )


def derived_metrics_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Deduplicate metrics, recalculate GDP per capita and return each metric's new and previous value."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, attach=[PROD_INDICATORS, PROD_METRICS]
    )
    return maintenance.refresh_metrics(warehouse, as_of).select(
        "metric_name", "metric_value", "calculated_at", "previous_value", "rows_before"
    )


def _compute_control_totals(
    warehouse: Warehouse, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return each table's row count and the sum of its control column."""
    control_dfs = {
        spec: warehouse.read(spec).selectExpr(
            f"{CONTROL_COLUMNS.get(spec, 'null')} as control"
        )
        for spec in specs
    }
    totals_df = storage.summarise_tables(
        control_dfs, F.sum("control").cast("decimal(38,8)").alias("value_sum")
    )
    return totals_df.selectExpr("table_name", "row_count as rows_after", "value_sum")
