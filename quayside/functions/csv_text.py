"""Parse RFC 4180 CSV text stored in a column.

Spark's CSV reader expects all files to share one header. Each delivered body has its own, so bodies
are split with regular expressions. All quantifiers are possessive, which prevents backtracking and
stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\ufeff"


def split_records(body: Column) -> Column:
    """Split a file body into records, skipping empty lines. Line breaks inside quotes don't end a record."""
    text = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    return array_remove(regexp_extract_all(text, lit(_RECORD), 0), "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED}[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
