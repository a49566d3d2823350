"""Score staged rates against their currency pair's history, so that anomalies can be reviewed before loading.

Rates are compared on a log scale, so 100x and 0.01x deviations score the same. The baseline and volatility
use the median and median absolute deviation (MAD), because production data also contains outliers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, ln, median, when

from quayside.operators.lookup import lookup
from quayside.plans.rates import PAIR_KEY

# Without a floor, any move in a pegged or rarely quoted currency would have an unbounded score.
MIN_VOLATILITY = 0.005
SUSPECT_SCORE = 6.0
# Scales a median absolute deviation to the standard deviation of normally distributed values.
_DEVIATION_TO_SIGMA = 1.4826


def pair_profiles(production: DataFrame) -> DataFrame:
    """Compute each pair's ``usual_rate`` and ``volatility`` from all its positive quotes (one per day)."""
    log_rates = production.where("rate > 0").select(*PAIR_KEY, ln("rate").alias("log"))
    with_median = log_rates.withColumn(
        "level", median("log").over(Window.partitionBy(*PAIR_KEY))
    )
    mad = median(F.abs(col("log") - col("level")))
    return with_median.groupBy(*PAIR_KEY).agg(
        exp(F.max("level")).alias("usual_rate"),
        greatest(mad * _DEVIATION_TO_SIGMA, lit(MIN_VOLATILITY)).alias("volatility"),
    )


def score_rates(
    staged: DataFrame, profiles: DataFrame, threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Add a ``score`` (the absolute robust z-score of the log rate) and a ``verdict`` to each staged rate.

    The verdict is "not_positive", "no_history", "suspect" or "usual"; the first two have a null score.
    """
    score = col("score")
    verdict = (
        when(col("rate") <= 0, "not_positive")
        .when(score.isNull(), "no_history")
        .when(score >= threshold, "suspect")
        .otherwise("usual")
    )
    return (
        lookup(
            staged.select("id", *PAIR_KEY, "extraction_timestamp", "rate"),
            profiles,
            PAIR_KEY,
        )
        .withColumn(
            "score", F.abs(ln(col("rate") / col("usual_rate"))) / col("volatility")
        )
        .withColumn("verdict", verdict)
    )
