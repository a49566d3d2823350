"""Parse and validate user files: JSON arrays of ``{"id", "username", "email", "phone", "company": {"name"}}``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    from_json,
    greatest,
    posexplode_outer,
    to_json,
    when,
)

from quayside.functions import json_values as json
from quayside.operators.conform import conform_to_schema
from quayside.schemas import STAGED_USERS

# Maps each staging column to its JSON path in a user record.
USER_FIELDS = {
    "username": "username",
    "email": "email",
    "phone": "phone",
    "company_name": "company.name",
}


def parse_user_elements(files: DataFrame) -> DataFrame:
    """Explode user files into one row per array element. ``user_id`` is null unless the element has an integer ID.

    A file that is not a JSON array produces a single row with its body and the ``reason`` "unreadable_file".
    """
    element = col("user.element")
    # VARIANT sorts object keys, so the rare file with an object or array in a user field is also parsed as strings.
    has_nested_fields = exists(
        "element",
        lambda user: greatest(
            *(_is_nested(user, path) for path in USER_FIELDS.values())
        ),
    )
    raw_elements = when(
        has_nested_fields,
        from_json(json.mark_numbers(col("body"), as_written=True), "array<string>"),
    )
    parsed_df = (
        json.with_envelope(files.where("kind = 'users'"), as_written=True)
        .withColumn("element", json.elements_at(json.unwrap(col("envelope")), "$"))
        .withColumns(
            {
                "text": coalesce(raw_elements, array()),
                "unreadable": col("element").isNull(),
            }
        )
        .withColumn("body", when(col("unreadable"), col("body")))
    )
    reason = when(json.is_too_large(col("envelope")), "file_too_large").when(
        col("unreadable"), "unreadable_file"
    )
    exploded_users = posexplode_outer(arrays_zip("element", "text")).alias(
        "record_no", "user"
    )
    return (
        parsed_df.withColumn("reason", reason)
        .select("*", exploded_users)
        .where("unreadable or record_no is not null")
        .select(
            "file_id",
            "record_no",
            json.integer_at(element, "$.id").alias("user_id"),
            *(
                _extract_field(element, col("user.text"), path).alias(name)
                for name, path in USER_FIELDS.items()
            ),
            col("landed_at").alias("extraction_timestamp"),
            coalesce(json.unmark_numbers(to_json(element)), "body").alias(
                "raw_response"
            ),
            "reason",
        )
    )


def check_users(files: DataFrame, as_of: datetime) -> DataFrame:
    """Return staging rows for all user records, setting ``reason`` on unreadable files and invalid records."""
    validated_df = conform_to_schema(parse_user_elements(files), STAGED_USERS, as_of)
    return validated_df.withColumn(
        "raw", when(col("reason").isNotNull(), col("raw_response"))
    )


def _extract_field(user: Column, raw_json: Column, path: str) -> Column:
    """Extract a user field as a string, returning non-string values as JSON text."""
    for name in path.split("."):
        raw_json = from_json(raw_json, f"{name} string")[name]
    return coalesce(
        when(_is_nested(user, path), json.unmark_numbers(raw_json)),
        json.text_at(user, f"$.{path}"),
    )


def _is_nested(user: Column, path: str) -> Column:
    return json.kind(json.value_at(user, f"$.{path}")).isin(json.OBJECT, json.ARRAY)
