"""Staging layer reports: data freshness, retention and daily volumes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    to_date,
    when,
    xxhash64,
)

from quayside.functions.times import subtract_duration, timestamp_literal
from quayside.operators.union import union_all
from quayside.operators.validation import recent_row_count
from quayside.plans.rates import PAIR_KEY
from quayside.policy import INDICATOR_LOOKBACK, RATE_LOOKBACK
from quayside.schemas import STAGED_INDICATORS, STAGED_RATES

# HyperLogLog (HLL) sketches with 2^14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14


def check_readiness(
    staged_rates: DataFrame, staged_indicators: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the rows in each of the two staging tables that fall within its feed's lookback window."""
    tables = (
        (STAGED_RATES.name, staged_rates, RATE_LOOKBACK),
        (STAGED_INDICATORS.name, staged_indicators, INDICATOR_LOOKBACK),
    )
    return union_all(
        recent_row_count(df, "extraction_timestamp", as_of, lookback).select(
            lit(name).alias("table_name"),
            lit(lookback // timedelta(hours=1)).alias("lookback_hours"),
            "*",
        )
        for name, df, lookback in tables
    )


def get_retention_cutoff(as_of: datetime, retention_days: int) -> datetime:
    """Return the retention cutoff. Staged rows older than this have expired."""
    return subtract_duration(as_of, timedelta(days=retention_days))


def is_retained(as_of: datetime, retention_days: int) -> Column:
    """Return a predicate for staged rows to retain. Rows with a null timestamp are kept, as their age is unknown."""
    extracted_at = col("extraction_timestamp")
    return extracted_at.isNull() | (
        extracted_at >= timestamp_literal(get_retention_cutoff(as_of, retention_days))
    )


def summarise_retention(
    retained: DataFrame, purged: DataFrame, value_column: str
) -> DataFrame:
    """Count retained and purged rows per extraction date, and sum ``value_column`` over the retained rows."""
    flagged = retained.withColumn("is_kept", lit(True)).unionByName(
        purged.withColumn("is_kept", lit(False))
    )
    return flagged.groupBy(_extraction_date()).agg(
        count_if("is_kept").alias("rows_kept"),
        count_if(~col("is_kept")).alias("rows_purged"),
        F.sum(when(col("is_kept"), col(value_column)))
        .cast("decimal(38,8)")
        .alias("kept_sum"),
    )


def compute_daily_control_totals(staged_rates: DataFrame) -> DataFrame:
    """Compute exact control totals of the staged rates per extraction date."""
    return staged_rates.groupBy(_extraction_date()).agg(
        count("*").alias("n_rows"),
        count_distinct(*PAIR_KEY).alias("n_pairs"),
        count("raw_response").alias("n_raw"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("rate").cast("decimal(38,8)").alias("rate_sum"),
    )


def estimate_daily_distinct_counts(staged_rates: DataFrame) -> DataFrame:
    """Estimate distinct pair and observation counts per extraction date. Only HLL sketches are shuffled."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return staged_rates.groupBy(_extraction_date()).agg(
        count("*").alias("n_rows"),
        approx_distinct(*PAIR_KEY).alias("approx_pairs"),
        approx_distinct(*PAIR_KEY, "extraction_timestamp", "rate").alias(
            "approx_observations"
        ),
    )


def _extraction_date() -> Column:
    return to_date("extraction_timestamp").alias("extraction_date")
