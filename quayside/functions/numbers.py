"""Exact decimal arithmetic and number formatting. Ties always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, shiftright, try_divide, when

INTEGER_TYPES = ("int", "bigint")

# Sizes are formatted in the smallest unit (powers of 1024) that keeps the value below the limit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
SIZE_LABEL_LIMIT = 10240

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_ZERO_OR_UNDERFLOW = r"^[^1-9]*[eE]|[eE]-0*[1-9]\d{4}"
_EXPONENT_OVERFLOW = r"[eE]\+?0*[1-9]\d{4}"


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number with an optional exponent."""
    return text.rlike(_NUMBER)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null if it is non-numeric or overflows.

    Extreme exponents are handled before casting, because even ``try_cast`` fails or hangs on them.
    """
    sanitized = (
        when(~(text.contains("e") | text.contains("E")), text)
        .when(~is_number(text), None)
        .when(text.rlike(_ZERO_OR_UNDERFLOW), "0")
        .when(~text.rlike(_EXPONENT_OVERFLOW), text)
    )
    return sanitized.try_cast(data_type)


def fit(number: Column, data_type: str) -> Column:
    """Round a decimal to ``data_type``, returning null on overflow. A plain integer cast would truncate."""
    return (F.round(number) if data_type in INTEGER_TYPES else number).try_cast(
        data_type
    )


def ratio(numerator: Column, denominator: Column, data_type: str) -> Column:
    """Divide a decimal and round to ``data_type``, returning null on division by zero or overflow."""
    return fit(try_divide(numerator, denominator), data_type)


def exact_mean(column: str, data_type: str) -> Column:
    """Aggregate a decimal column to its mean. Avoids ``avg``, which would first round to four extra digits."""
    return ratio(F.sum(column), F.count(column), data_type)


def percentage(count: Column, total: Column, data_type: str) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if the total is zero."""
    return ratio(count.cast("decimal(19,0)") * 100, total, data_type)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change, or null if ``previous`` is null or zero."""
    change = try_divide(
        (current - previous).cast("double") * 100, previous.cast("double")
    )
    # Adding zero normalizes the -0.0 produced by an unchanged negative value to 0.0.
    return change + 0.0


def size_label(size_bytes: Column) -> Column:
    """Format a byte count as a human-readable size, such as ``10239 bytes``, ``10 kB`` or ``954 MB``."""

    def format_in_unit(unit_index: int) -> Column:
        half_units = shiftright(size_bytes, 10 * unit_index - 1)
        return format_string(
            f"%d {SIZE_UNITS[unit_index]}", shiftright(half_units + 1, 1)
        )

    max_unit_index = len(SIZE_UNITS) - 1
    label = when(
        size_bytes < SIZE_LABEL_LIMIT, format_string(f"%d {SIZE_UNITS[0]}", size_bytes)
    )
    for unit_index in range(1, max_unit_index):
        unit_bytes = 1024**unit_index
        label = label.when(
            size_bytes < SIZE_LABEL_LIMIT * unit_bytes - unit_bytes // 2,
            format_in_unit(unit_index),
        )
    return label.when(size_bytes.isNotNull(), format_in_unit(max_unit_index))
