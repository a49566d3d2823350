"""Extraction jobs that parse landed payloads into staging and quarantine rejected records."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from quayside.jobs.catalog import record_statistics
from quayside.jobs.intake import (
    CSV_FILES,
    INDICATORS,
    RATES,
    USERS,
    Validator,
    ValidationResult,
    ExtractionResult,
    Feed,
    select_input_metadata,
    cached_check,
    ingest_new_inputs,
)
from quayside.operators.union import literal_rows
from quayside.plans import page_quality
from quayside.policy import FAILED
from quayside.schemas import LANDED_FILES
from quayside.session import cached, run_in_parallel
from quayside.sources import csv_files, indicator_pages, rate_documents, user_files
from quayside.sources.loose_files import read_loose_files
from quayside.sources.tables import has_table, read_landed, table_path
from quayside.warehouse import Warehouse

log = logging.getLogger(__name__)

# Identifies a landed file. The fingerprint changes when the file is overwritten.
_FINGERPRINT = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def extract_rates(
    warehouse: Warehouse,
    payloads: DataFrame,
    as_of: datetime,
    log_batches: bool = False,
) -> ExtractionResult:
    """Stage rates from new documents. One invalid document, in this or an earlier run, rejects its whole batch."""

    @contextmanager
    def validate(new_payloads: DataFrame) -> Iterator[ValidationResult]:
        previously_failed = (
            warehouse.read(RATES.control.batches)
            .where(col("state") == FAILED)
            .select("batch_id")
        )
        with (
            cached(rate_documents.parse_documents(new_payloads)) as documents,
            cached(
                rate_documents.find_invalid_batches(documents)
                .union(previously_failed)
                .distinct()
            ) as invalid_batches,
        ):
            # Counting materializes the cache, so Spark knows its size and can broadcast it if it is small enough.
            invalid_batches.count()
            flagged_df = rate_documents.reject_batch_documents(
                documents, invalid_batches
            )
            yield ValidationResult(
                rate_documents.validate_entries(flagged_df, as_of),
                rate_documents.count_entries(flagged_df),
            )

    return _extract(warehouse, RATES, payloads, validate, as_of, log_batches)


def extract_indicators(
    warehouse: Warehouse, pages: DataFrame, as_of: datetime, log_batches: bool = False
) -> ExtractionResult:
    """Stage records that have a value from new pages of all indicators. Batch validation only logs warnings."""

    @contextmanager
    def validate(new_pages: DataFrame) -> Iterator[ValidationResult]:
        page_metadata = select_input_metadata(INDICATORS, new_pages)
        with cached(indicator_pages.validate_pages(new_pages, as_of)) as validated_df:
            run_in_parallel(
                warehouse.spark,
                lambda: _warn_about_batches(
                    indicator_pages.drop_unreadable_pages(validated_df), page_metadata
                ),
                lambda: _warn_about_catalogs(new_pages, page_metadata),
            )
            yield ValidationResult(indicator_pages.drop_missing_values(validated_df))

    return _extract(warehouse, INDICATORS, pages, validate, as_of, log_batches)


def extract_users(
    warehouse: Warehouse, files: DataFrame, as_of: datetime, log_batches: bool = False
) -> ExtractionResult:
    """Stage users from newly delivered user files."""
    feed_files = files.where("kind = 'users'")
    validate = user_files.check_users
    return _extract(
        warehouse,
        USERS,
        feed_files,
        lambda df: cached_check(validate(df, as_of)),
        as_of,
        log_batches,
    )


def extract_csv_files(
    warehouse: Warehouse, files: DataFrame, as_of: datetime, log_batches: bool = False
) -> ExtractionResult:
    """Stage records from newly delivered CSV files."""
    feed_files = files.where("kind = 'csv'")
    validate = csv_files.check_csv_rows
    return _extract(
        warehouse,
        CSV_FILES,
        feed_files,
        lambda df: cached_check(validate(df, as_of)),
        as_of,
        log_batches,
    )


EXTRACTIONS = {
    RATES: extract_rates,
    INDICATORS: extract_indicators,
    USERS: extract_users,
    CSV_FILES: extract_csv_files,
}


def run_extraction(
    warehouse: Warehouse, feed: Feed, landing: str, as_of: datetime
) -> ExtractionResult:
    """Run a scheduled incremental extraction, logging each batch as a run. Raises ``ExtractionFailed`` if all fail."""
    result = extract_new_files(warehouse, feed, landing, as_of, log_batches=True)
    result.raise_if_failed(feed)
    return result


def extract_new_files(
    warehouse: Warehouse,
    feed: Feed,
    landing: str,
    as_of: datetime,
    log_batches: bool = False,
) -> ExtractionResult:
    """Incrementally extract a feed from the ``landing`` location, without opening already processed files.

    Files are identified by path, size and modification time, so late arrivals are picked up regardless of ids or age.
    """
    spark = warehouse.spark
    processed_files = warehouse.table(feed.control.files)
    is_drop_folder = feed.landing == LANDED_FILES and not has_table(
        spark, landing, feed.landing
    )
    folder = landing if is_drop_folder else table_path(spark, landing, feed.landing)
    all_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    new_files = all_files.selectExpr(f"{_FINGERPRINT} as fingerprint").join(
        processed_files.read(), "fingerprint", "left_anti"
    )
    # Collects one number per new file, which is less than Spark's own file listing holds on the driver.
    new_fingerprints = [fingerprint for (fingerprint,) in new_files.collect()]

    if is_drop_folder:
        landed_df = read_loose_files(
            spark, landing, files=_file_fingerprint_filter(new_fingerprints)
        )
    else:
        landed_df = read_landed(
            spark, landing, feed.landing, _file_fingerprint_filter(new_fingerprints)
        )
    result = EXTRACTIONS[feed](warehouse, landed_df, as_of, log_batches)
    processed_files.append(
        literal_rows(spark, zip(new_fingerprints), processed_files.spec.ddl).coalesce(1)
    )
    return result


def _file_fingerprint_filter(fingerprints: list[int]) -> Column:
    """Build a fingerprint predicate that Spark uses to prune its file listing."""
    return (
        expr(f"{_FINGERPRINT} in ({', '.join(map(str, fingerprints))})")
        if fingerprints
        else lit(False)
    )


def _extract(
    warehouse: Warehouse,
    feed: Feed,
    landed_df: DataFrame,
    validator: Validator,
    as_of: datetime,
    log_batches: bool,
) -> ExtractionResult:
    result = ingest_new_inputs(
        warehouse, feed, landed_df, validator, as_of, log_batches
    )
    record_statistics(
        warehouse, [feed.staging], as_of, {feed.staging: result.rows_staged}
    )
    return result


def _warn_about_batches(records: DataFrame, pages: DataFrame) -> None:
    invalid_df = page_quality.batch_verdicts(records, pages).where("not is_valid")
    n_batches, n_empty, n_errors = invalid_df.selectExpr(
        "count(*)", "count_if(n_records = 0)", "sum(n_errors)"
    ).first()
    if n_batches:
        log.warning(
            "%d indicator batches failed validation: %d empty, %d record errors",
            n_batches,
            n_empty,
            n_errors,
        )


def _warn_about_catalogs(pages: DataFrame, batches: DataFrame) -> None:
    unlisted_df = page_quality.find_unlisted_countries(pages, batches=batches)
    counts_by_country = unlisted_df.groupBy("country_code").agg(count("*"))
    if unlisted_counts := sorted(counts_by_country.collect()):
        summary = ", ".join(
            f"{country} ({n_batches})" for country, n_batches in unlisted_counts
        )
        log.warning(
            "Wanted countries that the catalog lacks, with the number of batches: %s",
            summary,
        )
