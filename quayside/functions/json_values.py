"""Strict, lossless JSON access through Spark's VARIANT type.

Unlike ``from_json``, a variant distinguishes a missing key from a null value, and ``2.5`` from ``"2.5"``. It would
convert numbers with an exponent or many digits to doubles, so those are encoded as strings with a marker prefix.
"""

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    udf,
    when,
)
from pyspark.sql.types import VariantType, VariantVal
from pyspark.sql.variant_utils import VariantBuilder

# The first three letters of the type names that ``schema_of_variant`` returns for JSON values.
OBJECT = "OBJ"
ARRAY = "ARR"
STRING = "STR"
NULL = "VOI"
INTEGER = "BIG"
DECIMAL = "DEC"

# Markers are random so that input can't spoof a number with a string, or the end marker with trailing text.
_NUMBER_MARK, _END_MARK, _TOO_LARGE_MARK = (f"#{uuid4().hex}" for _ in range(3))

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_SHORT_DECIMAL = r"-?+[\d.]{1,24}+(?![\d.eE])"
_SHORT_INTEGER = r"(?:0|-?+[1-9]\d{0,23}+)(?![\d.eE])"

# Spark's parser limits key length, string length and nesting depth. Shorter bodies can't hit any of these limits.
_MIN_LENGTH_OVER_PARSER_LIMIT = 2_000
_MAX_VARIANT_BYTES = 128 * 2**20


def with_envelope(df: DataFrame, as_written: bool = False) -> DataFrame:
    """Parse ``body`` into an ``envelope`` column. Use ``unwrap`` to extract the document.

    Spark ignores text after the first JSON value, so the body is wrapped in an array with an end marker as its second
    element to detect trailing content. Numbers keep their exact value, and with ``as_written`` also their original
    formatting, such as ``1.50``. A long body that Spark fails to parse may be valid but exceed a parser limit, so it
    is retried in a Python UDF. All other bodies stay in the JVM.
    """
    body, envelope = col("body"), col("envelope")
    text = concat(lit("["), mark_numbers(body, as_written), lit(f',"{_END_MARK}"]'))
    retry_text = when(
        envelope.isNull() & (octet_length(body) >= _MIN_LENGTH_OVER_PARSER_LIMIT), text
    )
    # Wrapping each parse in a generator stops the optimizer from inlining it into every downstream filter.
    parsed_df = df.withColumn("envelope", explode(array(try_parse_json(text))))
    return parsed_df.withColumn(
        "envelope", explode(array(coalesce(envelope, _fallback_parse(retry_text))))
    )


def unwrap(envelope: Column) -> Column:
    """Extract the document from an envelope, or return null if the body was null or malformed."""
    return when(_envelope_marker(envelope) == _END_MARK, value_at(envelope, "$[0]"))


def is_too_large(envelope: Column) -> Column:
    """Check whether a possibly well-formed body exceeds 128 MB or roughly a thousand levels of nesting."""
    return _envelope_marker(envelope).eqNullSafe(_TOO_LARGE_MARK)


def value_at(document: Column, path: str) -> Column:
    """Return the variant at ``path``. The result is SQL null only if the path is missing."""
    return try_variant_get(document, path, "variant")


def elements_at(document: Column, path: str) -> Column:
    """Return the elements of the array at ``path``, or null if there is no array."""
    return try_variant_get(document, path, "array<variant>")


def text_at(document: Column, path: str, if_absent: str | None = None) -> Column:
    """Return the string at ``path``, serializing other types as JSON text. JSON null becomes SQL null."""
    text = unmark_numbers(try_variant_get(document, path, "string"))
    if if_absent is None:
        return text
    return coalesce(text, when(value_at(document, path).isNull(), if_absent))


def string_at(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return when(
        kind(value_at(document, path)) == STRING,
        try_variant_get(document, path, "string"),
    )


def integer_at(document: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null for ``7.0``, ``"7"`` and integers that overflow 64 bits."""
    number = when(
        kind(value_at(document, path)) == INTEGER,
        try_variant_get(document, path, "bigint"),
    )
    return number.when(
        try_variant_get(document, path, "string") == f"{_NUMBER_MARK}-0", 0
    )


def kind(value: Column) -> Column:
    """Return a variant's JSON type code, for comparison with this module's constants."""
    type_code = substring(schema_of_variant(value), 1, 3)
    return when(
        (type_code == STRING) & value.cast("string").startswith(_NUMBER_MARK), DECIMAL
    ).otherwise(type_code)


def mark_numbers(body: Column, as_written: bool = False) -> Column:
    """Encode numbers as marker-prefixed strings where parsing would change their value or formatting."""
    skip_pattern = (
        rf'(?:[^"\d-]++|{_STRING}|{_SHORT_INTEGER if as_written else _SHORT_DECIMAL})*+'
    )
    replaced = regexp_replace(
        body, rf"\G({skip_pattern})({_NUMBER})(?=\s*+[,\]}}])", f'$1"{_NUMBER_MARK}$2"'
    )
    may_need_marking = body.rlike(
        r"\d[.eE]|-0|\d{25}" if as_written else r"\d(?:[eE]|[\d.]{24})"
    )
    return when(may_need_marking, replaced).otherwise(body)


def unmark_numbers(text: Column) -> Column:
    """Restore the original number literals in text encoded by ``mark_numbers``."""
    restored = regexp_replace(text, f'"?{_NUMBER_MARK}([^"]*+)"?', "$1")
    return when(text.contains(_NUMBER_MARK), restored).otherwise(text)


def _envelope_marker(envelope: Column) -> Column:
    return try_variant_get(envelope, "$[1]", "string")


def _fallback_parse(json_text: Column) -> Column:
    too_large_envelope = f'[null,"{_TOO_LARGE_MARK}"]'
    size_limit = _MAX_VARIANT_BYTES

    class Builder(VariantBuilder):
        def _get_integer_size(self, value: int) -> int:
            """Allow four-byte offsets, which the format supports and variants over 16 MB require."""
            return max(1, -(-value.bit_length() // 8))

    @udf(VariantType(), useArrow=False)
    def parse_refused_body(text: str | None) -> VariantVal | None:
        if text is None:
            return None
        try:
            # Python accepts NaN and Infinity, which are invalid JSON. Parsing them with int raises ValueError.
            json.loads(text, parse_constant=int)
        except ValueError:
            return None
        except RecursionError:
            return VariantVal.parseJson(too_large_envelope)
        try:
            return VariantVal(*Builder(size_limit).build(text))
        except (ValueError, RecursionError):
            return VariantVal.parseJson(too_large_envelope)

    return parse_refused_body(json_text)
