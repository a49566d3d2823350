"""Timestamp literals, lookback predicates and parsers for provider timestamp formats."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_add,
    transform,
    trim,
    trunc,
    try_to_timestamp,
    upper,
    weekofyear,
    when,
    zeroifnull,
)

# Time zone names that RFC 2822 allows in place of an offset, plus the widely used "UTC".
ZONE_OFFSETS = {
    "UT|UTC|GMT": "+0000",
    "EDT": "-0400",
    "EST|CDT": "-0500",
    "CST|MDT": "-0600",
    "MST|PDT": "-0700",
    "PST": "-0800",
}
RFC_2822 = "d MMM yyyy HH:mm[:ss][ XX]"
ISO_8601 = (
    "yyyy-MM-dd['T'HH[:mm[:ss[.SSSSSS]]][XXX][X]]",
    "yyyy-DDD['T'HH[:mm[:ss[.SSSSSS]]][XXX][X]]",
    "yyyyMMdd['T'HH[mm[ss[.SSSSSS]]][X]]",
    "yyyyDDD['T'HH[mm[ss[.SSSSSS]]][X]]",
)
# Formats that Spark's datetime patterns don't support: end of day (24:00), leap seconds in any time zone, week dates,
# and fractional hours or minutes.
_END_OF_DAY = r"(?<=\dT)24(?=(:?00){0,2}(\.0+)?([Z+-]|$))"
_LEAP_SECOND = r"(?<=\d\d:(?:14|29|44|59):|T\d\d(?:14|29|44|59))60"
_WEEK_DATE = r"^(\d{4})(-?)W(\d\d)\2([1-7])"
_COARSE_FRACTION = r"(T\d\d)(:?\d\d)?(\.\d+)"
# Spark would accept year 0 and signed years, which most clients can't represent.
_INVALID_YEAR = r"^\s*([+-]|0000)|\s(0000|[+-]\d+)\s+\d"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC rather than local time."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def time_or_now(timestamp: datetime | None) -> datetime:
    """Return ``timestamp`` in UTC, defaulting to the current time."""
    return datetime.now(UTC) if timestamp is None else as_utc(timestamp)


def subtract_duration(timestamp: datetime, duration: timedelta) -> datetime:
    """Subtract ``duration`` in UTC, so daylight saving transitions don't affect the result."""
    return as_utc(timestamp) - duration


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return lit(as_utc(timestamp))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def is_recent(timestamp_col: str, as_of: datetime, lookback: timedelta) -> Column:
    """Check whether a timestamp is strictly after ``as_of - lookback``. Future timestamps pass; nulls don't.

    The cutoff is a literal, so the predicate is pushed down to the Parquet scan.
    """
    return col(timestamp_col) > timestamp_literal(subtract_duration(as_of, lookback))


def parse_time(text: Column) -> Column:
    """Parse an RFC 2822 or ISO 8601 timestamp, returning null for anything else. The time zone defaults to UTC."""

    def parse(normalized: Column) -> Column:
        without_leap_second = regexp_replace(normalized, _LEAP_SECOND, "59")
        rfc_2822 = try_to_timestamp(
            _normalize_rfc_2822(without_leap_second), lit(RFC_2822)
        )
        parsed = coalesce(
            rfc_2822,
            _evaluate_once(_normalize_iso_8601(without_leap_second), _parse_iso_8601),
        )
        return timestamp_add(
            "second", normalized.rlike(_LEAP_SECOND).cast("int"), parsed
        )

    return _evaluate_once(
        upper(
            trim(regexp_replace(when(~text.rlike(_INVALID_YEAR), text), r"\s+", " "))
        ),
        parse,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_iso_8601(text: Column) -> Column:
    year, dash, week, weekday = (
        regexp_extract(text, _WEEK_DATE, group) for group in range(1, 5)
    )
    # ISO week 1 is the week containing 4 January.
    first_monday = trunc(concat(year, lit("-01-04")).try_cast("date"), "week")
    day = date_add(first_monday, 7 * week.try_cast("int") + weekday.try_cast("int") - 8)
    calendar_date = when(
        weekofyear(day) == week.try_cast("int"),
        replace(day.cast("string"), lit("-"), dash),
    )
    calendar_text = when(
        text.contains("W"), regexp_replace(text, lit(_WEEK_DATE), calendar_date)
    ).otherwise(text)

    normalized = regexp_replace(
        regexp_replace(calendar_text, _END_OF_DAY, "00"), _COARSE_FRACTION, "$1$2"
    )
    parsed = _evaluate_once(
        normalized,
        lambda x: coalesce(*(try_to_timestamp(x, lit(fmt)) for fmt in ISO_8601)),
    )
    minutes, fraction = (
        regexp_extract(text, _COARSE_FRACTION, group) for group in (2, 3)
    )
    seconds = zeroifnull(fraction.try_cast("decimal(6,6)")) * when(
        minutes == "", 3600
    ).otherwise(60)
    return parsed + make_dt_interval(
        days=text.rlike(_END_OF_DAY).cast("int"), secs=seconds
    )


def _normalize_rfc_2822(text: Column) -> Column:
    """Strip the weekday and trailing comment, expand two-digit years and replace zone names with offsets."""
    text = regexp_replace(text, r"^(MON|TUE|WED|THU|FRI|SAT|SUN), ?| ?\([^()]*\)$", "")
    text = regexp_replace(text, r" ([0-4]\d) ", " 20$1 ")
    text = regexp_replace(text, r" ([5-9]\d) ", " 19$1 ")
    for zone_names, offset in ZONE_OFFSETS.items():
        text = regexp_replace(text, f" ({zone_names})$", f" {offset}")
    return text


def _normalize_iso_8601(text: Column) -> Column:
    """Separate date and time with ``T``, and truncate fractional seconds to microseconds."""
    separated = regexp_replace(text, r"^([\d-]+) (?=\d)", "$1T")
    return regexp_replace(separated, r"[.,](\d{1,6})\d*", ".$1")
