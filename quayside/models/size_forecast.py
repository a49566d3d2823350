"""Forecast table sizes, to warn before a table reaches the size limit."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    unix_micros,
    when,
)

from quayside.functions.times import timestamp_literal, to_micros
from quayside.plans.storage import TABLE_KEY
from quayside.policy import TABLE_SIZE_WARNING_BYTES


def forecast_sizes(
    stats: DataFrame,
    as_of: datetime,
    horizon: timedelta = timedelta(days=30),
    limit_bytes: int = TABLE_SIZE_WARNING_BYTES,
) -> DataFrame:
    """Fit a linear regression of bytes over time per table, and evaluate it at ``as_of`` and ``as_of + horizon``.

    Tables with fewer than two distinct measurement times get null predictions.
    """
    points = stats.where(
        "recorded_at is not null and table_size_bytes is not null"
    ).select(
        *TABLE_KEY,
        (unix_micros("recorded_at") - unix_micros(timestamp_literal(as_of))).alias(
            "time"
        ),
        col("table_size_bytes").alias("size"),
    )
    trends = points.groupBy(*TABLE_KEY).agg(
        count("*").alias("n_points"),
        regr_slope("size", "time").alias("slope"),
        regr_intercept("size", "time").alias("intercept"),
        expr("min(time) < max(time)").alias("has_line"),
        # Rounding error must not push a constant-size table across the limit.
        expr("if(min(size) = max(size), double(min(size)), null)").alias("constant"),
    )

    def predict_size(offset: timedelta) -> Column:
        prediction = col("intercept") + col("slope") * to_micros(offset)
        return when(col("has_line"), coalesce("constant", prediction))

    return trends.select(
        *TABLE_KEY,
        "n_points",
        predict_size(timedelta(0)).alias("fitted_bytes"),
        predict_size(horizon).alias("forecast_bytes"),
    ).withColumn("will_warn", col("forecast_bytes") >= limit_bytes)
