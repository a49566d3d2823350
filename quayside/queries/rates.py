"""Reports on staged and production currency rates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.times import as_utc, subtract_duration
from quayside.models.rate_anomalies import pair_profiles, score_rates
from quayside.operators.validation import check_freshness
from quayside.plans import rates, staging
from quayside.policy import RATE_LOOKBACK
from quayside.queries import AS_OF
from quayside.schemas import PROD_RATES, STAGED_RATES
from quayside.sources.tables import read_table


def rates_latest_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each currency pair's daily closing rate from the last 48 hours of staged data."""
    staged = read_table(
        spark, data_dir, STAGED_RATES, subtract_duration(as_of, RATE_LOOKBACK)
    )
    return rates.get_recent_closing_rates(staged, as_of).select(
        *rates.PAIR_DAY_KEY, "rate", "extraction_timestamp"
    )


def rates_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of each base currency's latest staged rate, to detect stale feeds."""
    staged = read_table(spark, data_dir, STAGED_RATES)
    return check_freshness(
        staged, "extraction_timestamp", as_of, RATE_LOOKBACK, per=["base_currency"]
    )


def staging_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pairs and observations staged per day, to monitor coverage and redundant fetches."""
    return staging.estimate_daily_distinct_counts(
        read_table(spark, data_dir, STAGED_RATES)
    )


def rates_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between staging and production, per base currency and day."""
    return rates.reconcile_rates(
        read_table(spark, data_dir, STAGED_RATES),
        read_table(spark, data_dir, PROD_RATES),
    )


def rate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each staged rate against its pair's baseline level and volatility, and flag anomalies."""
    profiles = pair_profiles(read_table(spark, data_dir, PROD_RATES))
    return score_rates(read_table(spark, data_dir, STAGED_RATES), profiles)


def latest_rates_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest production rate for each currency pair."""
    return rates.get_latest_rates(read_table(spark, data_dir, PROD_RATES))


def rates_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production rate with its change since the pair's previous quote."""
    return rates.compute_daily_changes(read_table(spark, data_dir, PROD_RATES))


def rates_gap_fill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each pair's daily rates for the quarter to date, forward-filling missing days."""
    as_of_date = as_utc(as_of).date()
    quarter_start = date(
        as_of_date.year, as_of_date.month - (as_of_date.month - 1) % 3, 1
    )
    return rates.forward_fill_rates(
        read_table(spark, data_dir, PROD_RATES), quarter_start, as_of_date
    )


def rates_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's monthly open, high, low, close and mean rates."""
    return rates.summarise_by_month(read_table(spark, data_dir, PROD_RATES))


def rates_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rates that deviate by more than 1% from their cross rate via USD."""
    return rates.find_cross_rate_mismatches(read_table(spark, data_dir, PROD_RATES))


def rates_inverse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs whose direct and inverse rates on the same day are inconsistent by more than 1%."""
    return rates.find_inverse_mismatches(read_table(spark, data_dir, PROD_RATES))


def rates_routes_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base currency's USD rate using the shortest conversion path."""
    return rates.find_conversion_routes(
        read_table(spark, data_dir, PROD_RATES)
    ).withColumnRenamed("rate", "usd_rate")
