"""Derive the latest user records and USD booking amounts from delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quayside.operators.conform import accepted_rows
from quayside.operators.latest import latest_per_key
from quayside.operators.lookup import lookup_as_of
from quayside.policy import ANCHOR_CURRENCY
from quayside.session import materialise
from quayside.sources.csv_files import parse_csv_records, get_field_by_name
from quayside.sources.user_files import USER_FIELDS, parse_user_elements

BOOKING_FIELDS = ("booked_on", "currency", "amount")
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_AMOUNT_PATTERN = r"^-?\d{1,12}(\.\d{1,2})?\z"


def latest_user_records(files: DataFrame) -> DataFrame:
    """Return each user's latest record in full, with a snapshot count and first/last seen timestamps."""
    snapshots = parse_user_elements(files).where("user_id is not null")
    latest = latest_per_key(
        snapshots.withColumnRenamed("extraction_timestamp", "last_seen"),
        keys=["user_id"],
        order=["last_seen", "file_id", "record_no"],
        values=list(USER_FIELDS),
        summaries=[
            count("*").alias("n_snapshots"),
            F.min("last_seen").alias("first_seen"),
        ],
    )
    return latest.select(
        "user_id", *USER_FIELDS, "n_snapshots", "first_seen", "last_seen"
    )


def parse_bookings(files: DataFrame) -> DataFrame:
    """Parse records from CSV files that have the booking columns. Malformed dates and amounts become null."""
    raw_bookings = accepted_rows(parse_csv_records(files)).select(
        "file_id",
        "row_number",
        *(get_field_by_name(name).alias(name) for name in BOOKING_FIELDS)
    )
    return raw_bookings.dropna(subset=BOOKING_FIELDS).withColumns(
        {
            "booked_on": _null_unless_matches("booked_on", _DATE_PATTERN).try_cast(
                "date"
            ),
            "amount": _null_unless_matches("amount", _AMOUNT_PATTERN).try_cast(
                "decimal(14,2)"
            ),
        }
    )


def convert_to_usd(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert bookings to USD at the latest positive rate on or before the booking date."""
    usd_rates = rates.where(
        (col("target_currency") == ANCHOR_CURRENCY) & (col("rate") > 0)
    ).selectExpr(
        "base_currency as currency", "effective_date as booked_on", "rate as usd_rate"
    )
    # The as-of lookup reads the bookings twice, so checkpoint them to avoid reparsing the files.
    with_rates = lookup_as_of(
        materialise(bookings), usd_rates, ["currency"], "booked_on", "usd_rate"
    )
    usd_rate = when(col("currency") == ANCHOR_CURRENCY, 1).otherwise(col("usd_rate"))
    return with_rates.withColumn("usd_rate", usd_rate).withColumn(
        "amount_usd", (col("amount") * col("usd_rate")).cast("decimal(28,2)")
    )


def _null_unless_matches(column: str, pattern: str) -> Column:
    return when(col(column).rlike(pattern), col(column))
