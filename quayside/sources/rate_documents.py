"""Rate documents: ``{"result", "base_code", "time_last_update_utc", "rates": {code: number}}``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    map_values,
    size,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from quayside.functions import json_values as json
from quayside.functions.times import parse_time
from quayside.operators.conform import conform_to_schema
from quayside.operators.lookup import lookup
from quayside.operators.validation import Rules, violated_rules
from quayside.policy import MIN_RATES_PER_DOCUMENT
from quayside.schemas import STAGED_RATES

INVALID_DOCUMENT = "invalid_document"
BATCH_HELD_BACK = "batch_held_back"

_TIME_PATH = "$.time_last_update_utc"
# What the rates may look like as text when there are none.
_EMPTY_RATES_PATTERN = r'^(null|false|""|\[]|\{}|-?0(\.0+)?([eE].*)?)$'
_ENTRY_REASONS = {
    "base_currency_too_long": "base_too_long",
    "target_currency_too_long": "target_too_long",
}


def parse_documents(
    payloads: DataFrame, min_rates: int = MIN_RATES_PER_DOCUMENT
) -> DataFrame:
    """Decode and validate landed documents, one row each.

    ``errors`` lists the rules a document breaks, and ``reason`` is set if there are any. ``rates`` maps
    target codes to the text of their values. ``extraction_timestamp`` is the provider's update time,
    or the time of the fetch if the document has no such key.
    """
    document = col("document")
    decoded = (
        json.with_envelope(payloads)
        .withColumn("document", json.unwrap(col("envelope")))
        .withColumns(
            {
                "rate_kinds": transform(
                    map_values(_extract_rates(document, "variant")), json.kind
                ),
                "raw_time": json.text_at(document, _TIME_PATH),
                "time_text": json.string_at(document, _TIME_PATH),
            }
        )
    )
    is_object = try_variant_get(document, "$", "struct<result:variant>").isNotNull()
    errors = when(
        is_object,
        violated_rules(_document_rules(document, col("rate_kinds"), min_rates)),
    )
    no_object = when(json.is_too_large(col("envelope")), "too_large").otherwise(
        "unreadable"
    )
    fetch_time = when(json.value_at(document, _TIME_PATH).isNull(), col("fetched_at"))
    return decoded.select(
        "payload_id",
        "batch_id",
        col("requested_base").alias("base_currency"),
        json.string_at(document, "$.result").alias("result"),
        json.string_at(document, "$.base_code").alias("base_code"),
        # Done after the explode, this would be copied into every rule that an entry is filtered by.
        transform_values(
            _extract_rates(document, "string"),
            lambda _, text: json.unmark_numbers(text),
        ).alias("rates"),
        array_size("rate_kinds").alias("n_rates"),
        "raw_time",
        fetch_time.otherwise(parse_time(col("time_text"))).alias(
            "extraction_timestamp"
        ),
        errors.otherwise(array(no_object)).alias("errors"),
    ).withColumn("reason", when(size("errors") > 0, INVALID_DOCUMENT))


def find_invalid_batches(documents: DataFrame) -> DataFrame:
    """The ``batch_id`` of every batch with an invalid document, among parsed or quarantined ones."""
    return (
        documents.where(col("reason") == INVALID_DOCUMENT).select("batch_id").distinct()
    )


def reject_batch_documents(documents: DataFrame, batches: DataFrame) -> DataFrame:
    """Give the valid documents of these batches a ``reason`` too, so that no part of them loads."""
    marked = lookup(
        documents, batches.withColumn("_held", lit(BATCH_HELD_BACK)), ["batch_id"]
    )
    return marked.withColumn("reason", coalesce("reason", "_held")).drop("_held")


def validate_entries(documents: DataFrame, as_of: datetime) -> DataFrame:
    """One staging row per entry of each admitted document, with a ``reason`` if it can't be stored.

    A document that already has a reason stays a single row, with a null ``target_currency``.
    """
    admitted_rates = when(col("reason").isNull(), col("rates"))
    entries = documents.select(
        "*", explode_outer(admitted_rates).alias("target_currency", "raw_rate")
    )
    rate = expr(
        "case raw_rate when 'true' then '1' when 'false' then '0' else raw_rate end"
    )
    checked = conform_to_schema(
        entries.drop("rates").withColumn("rate", rate),
        STAGED_RATES,
        as_of,
        _ENTRY_REASONS,
    )
    bad_time = col("raw_time").isNotNull() & col("extraction_timestamp").isNull()
    return checked.withColumn(
        "reason", coalesce("reason", when(bad_time, "bad_timestamp"))
    )


def count_entries(documents: DataFrame) -> DataFrame:
    """Each document's ``payload_id`` with the ``n_rows`` that ``check_entries`` makes of it."""
    return documents.selectExpr(
        "payload_id", "if(reason is null, n_rates, 1) as n_rows"
    )


def _extract_rates(document: Column, value_type: str) -> Column:
    return try_variant_get(document, "$.rates", f"map<string,{value_type}>")


def _document_rules(document: Column, kinds: Column, min_rates: int) -> Rules:
    """``kinds`` holds the JSON kind of each rate, and is null unless the rates are an object."""
    value = json.value_at(document, "$.rates")
    is_empty = coalesce(
        array_size(kinds) == 0,
        json.unmark_numbers(to_json(value)).rlike(_EMPTY_RATES_PATTERN),
    )
    return {
        "missing_base_code": coalesce(json.string_at(document, "$.base_code"), lit(""))
        == "",
        "missing_rates": value.isNull() | is_empty,
        "non_success": ~json.text_at(document, "$.result").eqNullSafe("success"),
        "rates_not_object": value.isNotNull() & kinds.isNull(),
        "too_few_rates": value.isNull() | (array_size(kinds) < min_rates),
        "non_numeric_rate": arrays_overlap(
            kinds, lit([json.STRING, json.NULL, json.ARRAY, json.OBJECT])
        ),
    }
