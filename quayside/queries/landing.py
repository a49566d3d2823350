"""Previews and data quality reports for the landing layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from quayside.operators.conform import accepted_rows
from quayside.operators.union import union_all
from quayside.operators.validation import validate_batches
from quayside.plans import deliveries, page_quality
from quayside.queries import AS_OF
from quayside.schemas import FX_PAYLOADS, INDICATOR_PAGES, LANDED_FILES, PROD_RATES
from quayside.sources.csv_files import check_csv_rows
from quayside.sources.indicator_pages import (
    validate_pages,
    parse_indicator_records,
    drop_unreadable_pages,
    drop_missing_values,
)
from quayside.sources.rate_documents import validate_entries, parse_documents
from quayside.sources.tables import read_landed, read_table
from quayside.sources.user_files import check_users

RATE_COLUMNS = (
    "payload_id",
    "base_currency",
    "target_currency",
    "rate",
    "extraction_timestamp",
)
INDICATOR_COLUMNS = (
    "page_id",
    "record_no",
    "country_code",
    "country_name",
    "indicator_code",
    "indicator_name",
    "year",
    "value",
    "extraction_timestamp",
)


def rate_document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate document's header fields alongside the requested base currency."""
    return parse_documents(read_landed(spark, data_dir, FX_PAYLOADS)).select(
        "payload_id",
        "batch_id",
        col("base_currency").alias("requested_base"),
        "result",
        "base_code",
        col("extraction_timestamp").alias("updated_at"),
    )


def rate_payload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and errors for each rate document."""
    return parse_documents(read_landed(spark, data_dir, FX_PAYLOADS)).selectExpr(
        "payload_id",
        "reason is null as is_valid",
        "array_join(errors, ',') as errors",
        "n_rates",
    )


def rate_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rate batches pass validation, and which document blocks each failing batch."""
    documents = parse_documents(read_landed(spark, data_dir, FX_PAYLOADS))
    return validate_batches(
        documents, "batch_id", "payload_id", valid=col("reason").isNull()
    )


def landed_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the typed rates of all valid documents without staging them."""
    documents = parse_documents(read_landed(spark, data_dir, FX_PAYLOADS))
    return accepted_rows(validate_entries(documents, as_of)).select(*RATE_COLUMNS)


def landed_indicator_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flatten indicator pages into one typed row per record, including records that staging would reject."""
    validated = validate_pages(read_landed(spark, data_dir, INDICATOR_PAGES), as_of)
    return drop_unreadable_pages(validated).select(*INDICATOR_COLUMNS)


def indicator_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indicator records with a missing country, indicator or year."""
    records = parse_indicator_records(read_landed(spark, data_dir, INDICATOR_PAGES))
    return page_quality.find_record_errors(records).select(
        "page_id", "record_no", "error", "batch_id"
    )


def indicator_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each indicator batch is non-empty, has no errors and covers enough indicators."""
    records = parse_indicator_records(read_landed(spark, data_dir, INDICATOR_PAGES))
    return page_quality.batch_verdicts(
        records, read_table(spark, data_dir, INDICATOR_PAGES)
    )


def indicator_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated request is complete, and which page to resume fetching from."""
    return page_quality.find_page_gaps(read_landed(spark, data_dir, INDICATOR_PAGES))


def country_catalog_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every country code that has appeared in the provider's catalog."""
    return page_quality.summarise_catalog_codes(
        read_landed(spark, data_dir, INDICATOR_PAGES)
    )


def missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the in-scope countries missing from each batch's catalog."""
    return page_quality.find_unlisted_countries(
        read_table(spark, data_dir, INDICATOR_PAGES)
    )


def intake_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows that pass or fail staging validation, per feed and rejection reason."""
    files = read_landed(spark, data_dir, LANDED_FILES)
    feeds = {
        "rates": validate_entries(
            parse_documents(read_landed(spark, data_dir, FX_PAYLOADS)), as_of
        ),
        "indicators": drop_missing_values(
            validate_pages(read_landed(spark, data_dir, INDICATOR_PAGES), as_of)
        ),
        "users": check_users(files, as_of),
        "csv_files": check_csv_rows(files, as_of),
    }
    outcomes = union_all(
        df.select(
            lit(feed).alias("feed"), coalesce("reason", lit("fits")).alias("outcome")
        )
        for feed, df in feeds.items()
    )
    return outcomes.groupBy("feed", "outcome").agg(count("*").alias("n_rows"))


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed record for each user."""
    return deliveries.latest_user_records(read_landed(spark, data_dir, LANDED_FILES))


def csv_amounts_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bookings in landed CSV files to USD at the rate effective on the booking date."""
    bookings = deliveries.parse_bookings(read_landed(spark, data_dir, LANDED_FILES))
    return deliveries.convert_to_usd(bookings, read_table(spark, data_dir, PROD_RATES))
