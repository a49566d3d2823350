"""Reports on staged indicators, the production country table and derived metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.models.clusters import cluster_economic_profiles
from quayside.models.gap_estimates import estimate_gaps
from quayside.operators.validation import find_null_fields
from quayside.plans import indicators, metrics
from quayside.policy import YEARS
from quayside.queries import AS_OF
from quayside.schemas import (
    PROD_INDICATORS,
    PROD_METRICS,
    PROD_RATES,
    STAGED_INDICATORS,
)
from quayside.sources.tables import read_table

REQUIRED_FIELDS = (
    "country_code",
    "country_name",
    "indicator_code",
    "year",
    "value",
    "extraction_timestamp",
)
COUNTRY_COLUMNS = (
    *indicators.COUNTRY_YEAR,
    "country_name",
    *indicators.MEASURE_COLUMNS,
)
METRIC_COLUMNS = (
    "metric_name",
    "metric_value",
    "calculated_at",
    "array_join(source_tables, ',') as lineage",
)


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields that are null in each staged indicator record."""
    staged = read_table(spark, data_dir, STAGED_INDICATORS).withColumnRenamed(
        "id", "record_id"
    )
    return find_null_fields(staged, ["record_id"], REQUIRED_FIELDS)


def indicator_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values for in-scope countries, indicators and years."""
    return indicators.filter_in_scope(
        read_table(spark, data_dir, STAGED_INDICATORS)
    ).select("id", "country_code", "country_name", "indicator_code", "year", "value")


def indicators_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the next load would upsert, using each measure's maximum staged value."""
    return indicators.pivot_max_values(
        read_table(spark, data_dir, STAGED_INDICATORS)
    ).select(*COUNTRY_COLUMNS)


def indicators_pivot_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot staged indicators to one row per country and year, using each measure's latest value."""
    return indicators.pivot_latest_values(
        read_table(spark, data_dir, STAGED_INDICATORS)
    ).select(*COUNTRY_COLUMNS)


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the provider's revisions to previously reported values."""
    return indicators.find_revisions(read_table(spark, data_dir, STAGED_INDICATORS))


def indicators_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures where production doesn't match the provider's latest value."""
    staged = read_table(spark, data_dir, STAGED_INDICATORS)
    return indicators.find_outdated_measures(
        staged, read_table(spark, data_dir, PROD_INDICATORS)
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which in-scope years are missing a value, per country and core indicator."""
    return indicators.compute_year_coverage(
        read_table(spark, data_dir, STAGED_INDICATORS)
    )


def gdp_per_capita(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute GDP per capita from the current country table without writing the result."""
    gdp_metrics = metrics.compute_gdp_per_capita_metrics(
        read_table(spark, data_dir, PROD_INDICATORS), as_of
    )
    return gdp_metrics.selectExpr(*METRIC_COLUMNS)


def gdp_in_base_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert GDP and GDP per capita from USD to EUR and EGP at the latest rates."""
    countries = read_table(spark, data_dir, PROD_INDICATORS)
    return metrics.convert_gdp_to_currencies(
        countries, read_table(spark, data_dir, PROD_RATES)
    )


def country_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by GDP per capita within each year, with their year-over-year growth."""
    return metrics.compute_gdp_rank_and_growth(
        read_table(spark, data_dir, PROD_INDICATORS)
    )


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored metrics that depend on each source table, for impact analysis."""
    return metrics.summarise_lineage(read_table(spark, data_dir, PROD_METRICS))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country-years into four clusters by income, inflation and unemployment."""
    return cluster_economic_profiles(read_table(spark, data_dir, PROD_INDICATORS))


def indicator_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing unemployment rates, and predict the latest two years as a holdout set."""
    countries = read_table(spark, data_dir, PROD_INDICATORS)
    return estimate_gaps(countries, "unemployment_rate", held_out_from=YEARS[-2])
