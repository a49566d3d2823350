"""Pivot staged indicator observations by country and year, and report on revisions and coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    when,
)

from quayside.functions.numbers import fit
from quayside.operators.ordered import with_previous
from quayside.operators.pivot import pivot_codes
from quayside.policy import COUNTRIES, INDICATORS, MEASURES, YEARS
from quayside.schemas import PROD_INDICATORS

COUNTRY_YEAR = ["country_code", "year"]
MEASURE_COLUMNS = [measure.column for measure in MEASURES]
OBSERVATION_ORDER = ["extraction_timestamp", "id"]


def filter_in_scope(
    staged: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    indicators: Sequence[str] = INDICATORS,
    years: range = YEARS,
) -> DataFrame:
    """Filter to observations with a non-null value for the given countries, indicators and years."""
    return staged.where(
        col("country_code").isin(*countries) & _is_in_scope_value(indicators, years)
    )


def pivot_max_values(staged: DataFrame) -> DataFrame:
    """Pivot to one row per country and year, with the maximum staged value of each measure.

    This is the source of the production load. ``<measure>_unfit`` flags values that overflowed their
    production column type and became null.
    """
    return _pivot(staged, newest_by=())


def pivot_latest_values(staged: DataFrame) -> DataFrame:
    """Pivot like ``pivot_max_values``, but use each measure's latest value to reflect downward revisions."""
    return _pivot(staged, newest_by=OBSERVATION_ORDER)


def find_revisions(staged: DataFrame) -> DataFrame:
    """Return observations whose value differs from the previous staged value in the same series."""
    series_keys = ["country_code", "indicator_code", "year"]
    observations = staged.where(
        "year is not null and value is not null and extraction_timestamp is not null"
    )
    return (
        with_previous(observations, series_keys, OBSERVATION_ORDER, ["value"])
        .where("value != previous.value")
        .selectExpr(
            "id",
            *series_keys,
            "extraction_timestamp as revised_at",
            "previous.value as old_value",
            "value as new_value",
            "value - previous.value as delta",
        )
    )


def find_outdated_measures(staged: DataFrame, production: DataFrame) -> DataFrame:
    """Return measures whose production value is missing or differs from the provider's latest value.

    The load keeps the maximum staged value, so downward revisions are still reported after a load. So are
    values that overflow their column type, which the load stores as null.
    """

    def unpivot_measures(wide_df: DataFrame, value_col: str) -> DataFrame:
        typed = wide_df.select(
            *COUNTRY_YEAR,
            *(col(column).cast("decimal(24,4)") for column in MEASURE_COLUMNS),
        )
        return typed.unpivot(COUNTRY_YEAR, MEASURE_COLUMNS, "measure", value_col).where(
            col(value_col).isNotNull()
        )

    return (
        unpivot_measures(
            _pivot(staged, OBSERVATION_ORDER, keeps_unfit=True), "newest_value"
        )
        .join(
            unpivot_measures(production, "stored_value"),
            [*COUNTRY_YEAR, "measure"],
            "left",
        )
        .where("newest_value is distinct from stored_value")
    )


def compute_year_coverage(
    staged: DataFrame, indicators: Sequence[str] = INDICATORS, years: range = YEARS
) -> DataFrame:
    """Report which of ``years`` have a value for each staged country and requested indicator."""
    is_covered = _is_in_scope_value(indicators, years)
    cells = staged.select(
        "country_code",
        *(
            when(is_covered, col(name)).alias(name)
            for name in ("indicator_code", "year")
        ),
    )
    # Each list is bounded: at most one cell per requested indicator and year, plus one of nulls for all other rows.
    cells_by_country = (
        cells.distinct()
        .groupBy("country_code")
        .agg(collect_list(struct("indicator_code", "year")).alias("cells"))
    )
    return (
        cells_by_country.withColumn("indicator_code", explode(lit(list(indicators))))
        .withColumn(
            "covered",
            F.filter(
                "cells", lambda cell: cell.indicator_code == col("indicator_code")
            ),
        )
        .select(
            "country_code",
            "indicator_code",
            size("covered").alias("years_covered"),
            array_max("covered.year").alias("latest_year"),
            array_join(array_except(lit(list(years)), "covered.year"), ",").alias(
                "missing_years"
            ),
        )
    )


def _is_in_scope_value(indicators: Sequence[str], years: range) -> Column:
    in_year_range = col("year").between(years.start, years.stop - 1)
    return (
        col("indicator_code").isin(*indicators)
        & in_year_range
        & col("value").isNotNull()
    )


def _pivot(
    staged: DataFrame, newest_by: Sequence[str], keeps_unfit: bool = False
) -> DataFrame:
    wide_df = pivot_codes(
        staged.where("year is not null"),
        keys=COUNTRY_YEAR,
        code="indicator_code",
        value="value",
        columns=dict(MEASURES),
        labels=["country_name"],
        newest_by=newest_by,
    )
    cast_cols = {
        name: fit(col(name), PROD_INDICATORS.type_of(name)) for name in MEASURE_COLUMNS
    }
    overflow_flags = {
        f"{name}_unfit": col(name).isNotNull() & value.isNull()
        for name, value in cast_cols.items()
    }
    if keeps_unfit:
        cast_cols = {name: coalesce(value, name) for name, value in cast_cols.items()}
    return wide_df.withColumns(cast_cols | overflow_flags)
