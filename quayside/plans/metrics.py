"""Derive metrics from the production country table and report on stored metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.numbers import percent_change, ratio
from quayside.functions.times import timestamp_literal
from quayside.operators.latest import latest_per_key
from quayside.operators.lookup import lookup
from quayside.operators.merge import upsert
from quayside.operators.ordered import with_rank
from quayside.plans.rates import get_latest_rates
from quayside.policy import ANCHOR_CURRENCY, BASE_CURRENCIES
from quayside.schemas import PROD_METRICS

# Name of the country table in stored lineage.
COUNTRY_TABLE_LINEAGE = "production.country_indicators"
GDP_PER_CAPITA_NAME = "concat('gdp_per_capita_', country_code, '_', year)"
OTHER_BASE_CURRENCIES = tuple(
    code for code in BASE_CURRENCIES if code != ANCHOR_CURRENCY
)


def compute_gdp_per_capita_metrics(countries: DataFrame, as_of: datetime) -> DataFrame:
    """Compute GDP per capita for each country and year with both inputs. Zero population yields null."""
    gdp_per_capita = ratio(
        col("gdp_usd"), col("population_total"), PROD_METRICS.type_of("metric_value")
    )
    return countries.where(
        "gdp_usd is not null and population_total is not null"
    ).select(
        expr(GDP_PER_CAPITA_NAME).alias("metric_name"),
        gdp_per_capita.alias("metric_value"),
        timestamp_literal(as_of).alias("calculated_at"),
        lit([COUNTRY_TABLE_LINEAGE]).alias("source_tables"),
    )


def recompute_metrics(
    metrics: DataFrame, countries: DataFrame, as_of: datetime
) -> DataFrame:
    """Deduplicate to the latest row per metric name, then upsert recomputed GDP per capita metrics.

    Existing rows keep their lineage. ``previous_value`` and ``rows_before`` hold each metric's previously
    stored value and row count.
    """
    latest = latest_per_key(
        metrics,
        keys=["metric_name"],
        order=["calculated_at", "id"],
        values=["metric_value", "source_tables"],
        summaries=[count("*").alias("rows_before")],
    ).withColumn("previous_value", col("metric_value"))
    merged = upsert(
        latest,
        compute_gdp_per_capita_metrics(countries, as_of),
        ["metric_name"],
        {"source_tables": lit(True)},
    )
    return merged.withColumn("rows_before", zeroifnull("rows_before"))


def with_stored_gdp_per_capita(countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the most recently stored ``gdp_per_capita`` and its ``metric_id`` for each country and year."""
    latest_metrics = metrics.groupBy("metric_name").agg(
        max_by("metric_value", "id").alias("gdp_per_capita"),
        F.max("id").alias("metric_id"),
    )
    return countries.withColumn("metric_name", expr(GDP_PER_CAPITA_NAME)).join(
        latest_metrics, "metric_name", "left"
    )


def summarise_lineage(metrics: DataFrame) -> DataFrame:
    """Count metric rows and distinct names per source table. Metrics without lineage are grouped under null."""
    source_table = explode_outer(array_distinct(array_compact("source_tables")))
    return (
        metrics.withColumn("source_table", source_table)
        .groupBy("source_table")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("metric_name").alias("n_metrics"),
            F.max("calculated_at").alias("last_calculated"),
        )
    )


def convert_gdp_to_currencies(
    countries: DataFrame,
    rates: DataFrame,
    currencies: Sequence[str] = OTHER_BASE_CURRENCIES,
) -> DataFrame:
    """Convert GDP and GDP per capita for every country and year to each currency at the latest positive rate."""
    valid_rates = rates.where(
        col("target_currency").isin(*currencies) & (col("rate") > 0)
    )
    # Safe to broadcast: at most one row per currency.
    latest_rates = broadcast(
        get_latest_rates(valid_rates, ANCHOR_CURRENCY).selectExpr(
            "target_currency as currency", "effective_date as rate_date", "rate"
        )
    )
    converted_gdp = col("gdp_usd").cast("double") * col("rate").cast("double")
    return (
        countries.where("gdp_usd is not null")
        .withColumn("currency", explode(lit(list(currencies))))
        .join(latest_rates, "currency", "left")
        .select(
            "country_code",
            "year",
            "currency",
            "rate_date",
            "rate",
            converted_gdp.alias("gdp"),
            try_divide(converted_gdp, col("population_total")).alias("gdp_per_capita"),
        )
    )


def compute_gdp_rank_and_growth(countries: DataFrame) -> DataFrame:
    """Compute each country's GDP per capita, its rank within the year and its year-over-year growth."""
    per_capita = countries.where("gdp_usd is not null and population_total > 0").select(
        "country_code",
        "year",
        ratio(col("gdp_usd"), col("population_total"), "decimal(22,4)").alias(
            "gdp_per_capita"
        ),
    )
    # Rank distinct values so that tied rows share a rank without being shuffled to one task.
    value_counts = per_capita.groupBy("year", "gdp_per_capita").agg(
        count("*").alias("n_countries")
    )
    ranks = with_rank(
        value_counts,
        ["year"],
        [-col("gdp_per_capita")],
        weight="n_countries",
        cut_from=per_capita,
    )

    country_window = Window.partitionBy("country_code").orderBy("year")
    prior_year_value = when(
        lag("year").over(country_window) + 1 == col("year"),
        lag("gdp_per_capita").over(country_window),
    )
    with_growth = per_capita.withColumn(
        "growth_pct", percent_change(col("gdp_per_capita"), prior_year_value)
    )
    return lookup(with_growth, ranks, ["year", "gdp_per_capita"]).select(
        *per_capita.columns, col("place").cast("int").alias("year_rank"), "growth_pct"
    )
