"""Impute an indicator for the years in which a country has no value.

The estimate is the country's mean plus its last observed deviation from that mean, decayed over time.
The yearly decay factor is an AR(1) coefficient fitted across all countries. A country with no
observations gets the overall mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, last, lit, when, zeroifnull


def estimate_gaps(
    countries: DataFrame, indicator: str, held_out_from: int
) -> DataFrame:
    """Return an ``estimate`` for each row where ``indicator`` is null or the year is ``held_out_from`` or later.

    Held-out values are excluded from fitting and returned as ``actual`` for evaluation.
    If there are no training values, estimates are null.
    """
    # The table has one row per country and year, so these windows are bounded by the number of years.
    country_window = Window.partitionBy("country_code")
    prior_years = country_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    year = col("year").cast("bigint")
    observed = when(year < held_out_from, col(indicator).cast("double"))
    panel = countries.select(
        "country_code",
        "year",
        col(indicator).alias("actual"),
        observed.alias("known"),
        avg(observed).over(country_window).alias("level"),
        (
            last(observed, ignorenulls=True).over(prior_years)
            - avg(observed).over(country_window)
        ).alias("last_departure"),
        (year - F.max(when(observed.isNotNull(), year)).over(prior_years)).alias(
            "years_since"
        ),
    )

    slope_sql = (
        "regr_slope(known - level, last_departure) filter (where years_since = 1)"
    )
    overall_mean, decay_factor = panel.selectExpr(
        "avg(known)", f"least(greatest({slope_sql}, 0), 1)"
    ).first()
    decayed_deviation = zeroifnull(
        F.pow(lit(decay_factor), "years_since") * col("last_departure")
    )
    estimate = coalesce("level", lit(overall_mean)) + decayed_deviation
    return panel.where("known is null").select(
        "country_code", "year", "actual", estimate.alias("estimate")
    )
