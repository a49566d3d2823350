"""Derive daily exchange rates from staging, reconcile them with production and build market reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from quayside.functions.numbers import exact_mean, percent_change
from quayside.functions.times import is_recent
from quayside.operators.latest import latest_per_key
from quayside.operators.merge import INSERT, UPDATE
from quayside.operators.routes import shortest_routes_to
from quayside.policy import ANCHOR_CURRENCY, RATE_LOOKBACK

PAIR_KEY = ["base_currency", "target_currency"]
PAIR_DAY_KEY = [*PAIR_KEY, "effective_date"]

# Refetched rows share the provider's timestamp. Ties are broken by the latest payload, and rows
# migrated without a payload rank below any that have one.
OBSERVATION_ORDER = ["extraction_timestamp", "payload_id", "id"]


def get_closing_rates(staged: DataFrame) -> DataFrame:
    """Return the latest staged observation per pair and UTC day, ignoring rows without a timestamp."""
    with_date = staged.where("extraction_timestamp is not null").withColumn(
        "effective_date", to_date("extraction_timestamp")
    )
    return latest_per_key(with_date, PAIR_DAY_KEY, OBSERVATION_ORDER, ["rate"])


def get_recent_closing_rates(
    staged: DataFrame, as_of: datetime, lookback: timedelta = RATE_LOOKBACK
) -> DataFrame:
    """Return closing rates for the observations in the lookback window of a load at ``as_of``."""
    return get_closing_rates(
        staged.where(is_recent("extraction_timestamp", as_of, lookback))
    )


def find_corrections(staged: DataFrame, production: DataFrame) -> DataFrame:
    """Return closing rates across all history that are missing or different in production, with its ``old_rate``.

    Skips production rates known to come from a later observation that has since been purged from staging.
    """
    current_rates = production.select(
        *PAIR_DAY_KEY, col("rate").alias("old_rate"), "staged_from"
    )
    return (
        get_closing_rates(staged)
        .join(current_rates, PAIR_DAY_KEY, "left")
        .where("rate is distinct from old_rate")
        .where(
            col("staged_from").isNull()
            | (col("staged_from") <= struct(*OBSERVATION_ORDER))
        )
        .drop("staged_from")
        .withColumn("action", when(col("old_rate").isNull(), INSERT).otherwise(UPDATE))
    )


def reconcile_rates(
    staged: DataFrame, production: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Count matching, mismatched, staging-only and production-only rates per base currency and day."""
    closing_rate = col("closing")
    production_rate = col("loaded")
    joined = (
        get_closing_rates(staged)
        .select(*PAIR_DAY_KEY, col("rate").alias("closing"))
        .join(
            production.select(*PAIR_DAY_KEY, col("rate").alias("loaded")),
            PAIR_DAY_KEY,
            "full",
        )
    )
    within_tolerance = (
        F.abs(closing_rate - production_rate) * 100
        <= F.abs(production_rate) * tolerance_percent
    )
    return joined.groupBy("base_currency", "effective_date").agg(
        count_if(within_tolerance).alias("n_agree"),
        count_if(~within_tolerance).alias("n_differ"),
        count_if(production_rate.isNull()).alias("n_only_staged"),
        count_if(closing_rate.isNull()).alias("n_only_production"),
    )


def get_latest_rates(
    production: DataFrame, base_currency: str | None = None
) -> DataFrame:
    """Return the latest rate for each pair, optionally filtered to one base currency."""
    filtered = (
        production
        if base_currency is None
        else production.where(col("base_currency") == base_currency)
    )
    return filtered.groupBy(*PAIR_KEY).agg(
        F.max("effective_date").alias("effective_date"),
        max_by("rate", "effective_date").alias("rate"),
    )


def compute_daily_changes(production: DataFrame) -> DataFrame:
    """Return each rate with the pair's previous quote and the percent change, regardless of date gaps."""
    return production.select(
        *PAIR_DAY_KEY,
        "rate",
        lag("effective_date").over(_pair_history_window()).alias("previous_date"),
        lag("rate").over(_pair_history_window()).alias("previous_rate"),
    ).withColumn("change_pct", percent_change(col("rate"), col("previous_rate")))


def forward_fill_rates(
    production: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each pair's rate over the inclusive date range, omitting days before its first quote."""
    next_quote_date = lead("effective_date").over(_pair_history_window())
    intervals = production.where(col("effective_date") <= end_date).withColumns(
        {
            "from_day": greatest("effective_date", lit(start_date)),
            "to_day": coalesce(date_sub(next_quote_date, 1), lit(end_date)),
        }
    )
    return (
        intervals.where("from_day <= to_day")
        .select(
            *PAIR_KEY,
            explode(sequence("from_day", "to_day")).alias("rate_date"),
            col("effective_date").alias("quoted_date"),
            "rate",
        )
        .withColumn("age_days", datediff("rate_date", "quoted_date"))
    )


def summarise_by_month(production: DataFrame) -> DataFrame:
    """Compute each pair's monthly open, close, low, high and mean rate over its quoted days."""
    return production.groupBy(
        *PAIR_KEY, trunc("effective_date", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("n_days"),
        min_by("rate", "effective_date").alias("open_rate"),
        max_by("rate", "effective_date").alias("close_rate"),
        F.min("rate").alias("low_rate"),
        F.max("rate").alias("high_rate"),
        exact_mean("rate", "decimal(20,8)").alias("avg_rate"),
    )


def find_cross_rate_mismatches(
    production: DataFrame, via_currency: str = ANCHOR_CURRENCY, tolerance: float = 0.01
) -> DataFrame:
    """Return rates that deviate by more than ``tolerance`` from the same-day cross rate through ``via_currency``."""

    def get_leg_rates(via_col: str, join_col: str, rate_alias: str) -> DataFrame:
        leg_rates = production.where((col(via_col) == via_currency) & (col("rate") > 0))
        return leg_rates.select(
            join_col, "effective_date", col("rate").cast("double").alias(rate_alias)
        )

    return (
        production.where(
            (col("base_currency") != via_currency)
            & (col("target_currency") != via_currency)
        )
        .join(
            get_leg_rates("target_currency", "base_currency", "first_leg"),
            ["base_currency", "effective_date"],
        )
        .join(
            get_leg_rates("base_currency", "target_currency", "second_leg"),
            ["target_currency", "effective_date"],
        )
        .select(
            *PAIR_DAY_KEY,
            "rate",
            (col("first_leg") * col("second_leg")).alias("implied_rate"),
        )
        .withColumn("ratio", col("rate") / col("implied_rate"))
        .where(_differs_from_one("ratio", tolerance))
    )


def find_inverse_mismatches(
    production: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return pairs quoted in both directions on a day whose round trip gains or loses more than ``tolerance``.

    Each mismatch is listed once, with the alphabetically first currency code as its base.
    """
    inverse_rates = production.where("base_currency > target_currency").selectExpr(
        "target_currency as base_currency",
        "base_currency as target_currency",
        "effective_date",
        "rate as rate_back",
    )
    return (
        production.where("base_currency < target_currency")
        .join(inverse_rates, PAIR_DAY_KEY)
        .selectExpr(
            *PAIR_DAY_KEY,
            "rate",
            "rate_back",
            "double(rate) * double(rate_back) as round_trip",
        )
        .where(_differs_from_one("round_trip", tolerance))
    )


def find_conversion_routes(
    production: DataFrame, destination: str = ANCHOR_CURRENCY
) -> DataFrame:
    """Find the shortest route from every other base currency to ``destination``, using the latest positive rates."""
    latest_rates = get_latest_rates(
        production.where("rate > 0 and base_currency != target_currency")
    )
    edges = latest_rates.selectExpr(
        "base_currency as node",
        "target_currency as next_node",
        "double(rate) as factor",
    )
    currencies = (
        production.selectExpr("base_currency as node")
        .where(col("node") != destination)
        .distinct()
    )
    return currencies.join(
        shortest_routes_to(edges, destination), "node", "left"
    ).selectExpr(
        "node as currency", "hops", "next_node as next_currency", "factor as rate"
    )


def _differs_from_one(ratio_col: str, tolerance: float) -> Column:
    """Check whether a ratio differs from 1 by more than ``tolerance``.

    The epsilon prevents floating-point error from flagging a ratio exactly at the tolerance.
    """
    return F.abs(col(ratio_col) - 1) > tolerance + 1e-15


def _pair_history_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date.

    Production has one row per pair and day, so partition size is bounded by the number of days.
    """
    return Window.partitionBy(*PAIR_KEY).orderBy("effective_date")
