"""Parse indicator and country catalog response pages, formatted as ``[metadata, [record, ...]]``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode_outer,
    substring,
    to_json,
    when,
)

from quayside.functions import json_values as json
from quayside.operators.conform import conform_to_schema
from quayside.schemas import STAGED_INDICATORS

INDICATOR_ENDPOINT = "indicator"
CATALOG_ENDPOINT = "country"


def parse_pages(pages_df: DataFrame, endpoint: str) -> DataFrame:
    """Parse one endpoint's pages into ``records`` (null if unreadable) and the reported ``stated_pages`` count."""
    document = json.unwrap(col("envelope"))
    return (
        json.with_envelope(pages_df.where(col("endpoint") == endpoint))
        .withColumns(
            {
                "records": json.elements_at(document, "$[1]"),
                "stated_pages": json.integer_at(document, "$[0].pages"),
                "too_large": json.is_too_large(col("envelope")),
            }
        )
        .drop("envelope")
    )


def parse_indicator_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per indicator record, leaving ``value`` as a string.

    Missing names and codes become '', JSON nulls stay null, and a date that is not a plain year produces a
    null ``year``. The indicator code is taken from the request.
    """
    return drop_unreadable_pages(_flatten_pages(pages_df)).drop("reason", "raw")


def validate_pages(pages_df: DataFrame, as_of: datetime) -> DataFrame:
    """Conform records to the staging schema. Invalid records get a rejection ``reason`` and their ``raw`` JSON.

    A page without a record array produces one row with the reason "unreadable_page" and its body.
    Records without a value are kept because validation counts them; ``drop_missing_values`` removes them.
    """
    records_df = _flatten_pages(pages_df).withColumn(
        "lacks_value", expr("value is null and record_no is not null")
    )
    validated_df = conform_to_schema(records_df, STAGED_INDICATORS, as_of)
    raw = when(
        col("reason").isNotNull(),
        coalesce("raw", json.unmark_numbers(to_json("record"))),
    )
    return validated_df.withColumn("raw", raw).drop("record")


def drop_unreadable_pages(df: DataFrame) -> DataFrame:
    """Drop the placeholder rows for unreadable pages."""
    return df.where("record_no is not null")


def drop_missing_values(validated_df: DataFrame) -> DataFrame:
    """Drop records for which the provider has no value. They are neither staged nor treated as errors."""
    return validated_df.where("not lacks_value").drop("lacks_value")


def parse_catalog_entries(pages_df: DataFrame) -> DataFrame:
    """Return ``batch_id, fetched_at, country_code`` for each catalog record.

    The country code is the first three characters of the record's ID.
    """
    country_code = substring(
        coalesce(json.string_at(col("record"), "$.id"), lit("")), 1, 3
    )
    return (
        parse_pages(pages_df, CATALOG_ENDPOINT)
        .withColumn("record", explode(coalesce("records", array())))
        .select("batch_id", "fetched_at", country_code.alias("country_code"))
    )


def _flatten_pages(pages_df: DataFrame) -> DataFrame:
    record = col("record")
    date = coalesce(
        json.string_at(record, "$.date"),
        json.integer_at(record, "$.date").cast("string"),
    )
    return (
        parse_pages(pages_df, INDICATOR_ENDPOINT)
        .withColumn("unreadable", col("records").isNull())
        .withColumn("raw", when(col("unreadable"), col("body")))
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .where("unreadable or record_no is not null")
        .withColumn("date", date)
        .select(
            "page_id",
            "batch_id",
            "record_no",
            "record",
            json.text_at(record, "$.countryiso3code", if_absent="").alias(
                "country_code"
            ),
            json.text_at(record, "$.country.value", if_absent="").alias("country_name"),
            col("requested_indicator").alias("indicator_code"),
            json.text_at(record, "$.indicator.value", if_absent="").alias(
                "indicator_name"
            ),
            when(col("date").rlike(r"^\d{1,4}\z"), col("date").try_cast("int")).alias(
                "year"
            ),
            json.text_at(record, "$.value").alias("value"),
            col("fetched_at").alias("extraction_timestamp"),
            when(col("too_large"), "page_too_large")
            .when(col("unreadable"), "unreadable_page")
            .alias("reason"),
            "raw",
        )
    )
