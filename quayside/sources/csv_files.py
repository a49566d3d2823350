"""Parse landed CSV files using each file's own header."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    explode,
    get,
    length,
    map_from_arrays,
    posexplode,
    size,
    to_json,
    when,
)

from quayside.functions.csv_text import split_fields, split_records
from quayside.operators.conform import conform_to_schema
from quayside.operators.validation import first_violated_rule
from quayside.schemas import STAGED_CSV_ROWS


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV data record, with its ``header``, ``fields`` and ``raw`` text.

    ``row_number`` is the record's 1-based position in its file. ``reason`` is set on records that can't be
    mapped to the header, and on every record of a file whose name or source is too long for staging.
    """
    lines_df = (
        files.where("kind = 'csv'")
        # Wrap the split in a generator so it runs once per file and downstream filters don't re-evaluate it.
        .withColumn("lines", explode(array(split_records(col("body")))))
        .withColumn("header", explode(array(split_fields(get("lines", 0)))))
        .withColumn("ambiguous", size(array_distinct("header")) < size("header"))
    )
    max_lengths = {
        field.name: field.max_length
        for field in STAGED_CSV_ROWS.fields
        if field.max_length
    }
    rules = {
        f"{name}_too_long": length(name) > max_length
        for name, max_length in max_lengths.items()
    }
    rules |= {
        "repeated_header_name": col("ambiguous"),
        "ragged_record": size("fields") != size("header"),
    }
    return (
        lines_df.select("*", posexplode("lines").alias("row_number", "raw"))
        .where("row_number > 0")
        .withColumn("fields", explode(array(split_fields(col("raw")))))
        .withColumn("reason", first_violated_rule(rules))
        .drop("kind", "body", "lines", "ambiguous")
    )


def get_field_by_name(name: str) -> Column:
    """Return the named field of a ``parse_csv_records`` row, or null if the file has no such column."""
    return get("fields", array_position("header", name).cast("int") - 1)


def check_csv_rows(files: DataFrame, as_of: datetime) -> DataFrame:
    """Return staging rows with each record as a JSON object. Invalid records get a rejection ``reason`` instead."""
    is_valid = col("reason").isNull()
    records_df = parse_csv_records(files).select(
        "file_id",
        "row_number",
        "filename",
        when(is_valid, to_json(map_from_arrays("header", "fields"))).alias("row_data"),
        "source",
        col("landed_at").alias("ingestion_timestamp"),
        when(~is_valid, col("raw")).alias("raw"),
        "reason",
    )
    return conform_to_schema(records_df, STAGED_CSV_ROWS, as_of)
