"""Warehouse business rules: extraction scope, lookback windows and check thresholds."""

from datetime import timedelta
from typing import NamedTuple


class Measure(NamedTuple):
    """An indicator code and its target column in the country table."""

    code: str
    column: str


class Schedule(NamedTuple):
    """A job schedule that repeats every ``period``, starting at ``offset`` after Sunday 00:00 UTC."""

    period: timedelta
    offset: timedelta


# Base currencies to request rates for. Cross rates and conversions go through the anchor currency.
BASE_CURRENCIES = ("USD", "EUR", "EGP")
ANCHOR_CURRENCY = "USD"

# Countries, indicators and years requested by the weekly extraction.
COUNTRIES = ("EGY", "SAU", "ARE", "QAT", "JOR", "LBN", "IRQ", "OMN", "KWT", "BHR")
MEASURES = (
    Measure("NY.GDP.MKTP.CD", "gdp_usd"),
    Measure("SP.POP.TOTL", "population_total"),
    Measure("FP.CPI.TOTL.ZG", "inflation_rate"),
    Measure("SL.UEM.TOTL.ZS", "unemployment_rate"),
)
INDICATORS = tuple(measure.code for measure in MEASURES)
YEARS = range(2020, 2026)

# A rate document with fewer entries than this is considered truncated.
MIN_RATES_PER_DOCUMENT = 10
MIN_INDICATORS_PER_BATCH = 2

RATE_LOOKBACK = timedelta(hours=48)
INDICATOR_LOOKBACK = timedelta(hours=168)
RUN_LOOKBACK = timedelta(days=7)
RUN_TIME_LIMIT = timedelta(hours=1)
STAGING_RETENTION_DAYS = 30

TABLE_SIZE_WARNING_BYTES = 1_000_000_000
HEALTHY_SUCCESS_PERCENT = 90

# Run states and check statuses, as stored in the monitoring tables.
SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"
PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Scheduled jobs are logged as <kind>__<site>.
SITE_SEPARATOR = "__"
SCHEDULES = {
    "extract_rates": Schedule(timedelta(days=1), timedelta(hours=6)),
    "extract_indicators": Schedule(timedelta(weeks=1), timedelta(hours=2)),
    "load_warehouse": Schedule(timedelta(days=1), timedelta(hours=7)),
    "monitor_health": Schedule(timedelta(hours=6), timedelta(0)),
}
