"""Predict a run's failure probability from its job and start time.

The baseline is the job's failure rate, smoothed towards the overall rate when the job has few runs.
The odds are then scaled by timing category: a scheduled run that starts well after the hour is usually
a retry, and retries fail far more often than on-time runs.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    minute,
    substring_index,
    when,
    zeroifnull,
)

from quayside.functions.times import subtract_duration, timestamp_literal
from quayside.operators.lookup import lookup
from quayside.policy import FAILED, RUN_LOOKBACK, SCHEDULES, SITE_SEPARATOR, SUCCESS

# Candidate prior strengths: the run count at which a job's history and the overall rate have equal weight.
# The one that best predicts the last training week from the earlier weeks is used; ties go to the first.
PRIOR_RUNS = (10, 5, 20)
# Pseudocount added to each timing category's observed and expected outcomes, so rare categories have little effect.
PRIOR_OUTCOMES = 50
LATE_FROM_MINUTE = 5


class _Prior(NamedTuple):
    """Smoothing prior that adds ``runs`` pseudo-observations at the overall failure rate to each job's history."""

    overall_rate: float
    runs: int

    def rate(self, failures: Column, runs: Column) -> Column:
        return (failures + self.runs * self.overall_rate) / (runs + self.runs)


def score_runs(runs: DataFrame, trained_until: datetime) -> DataFrame:
    """Train on finished runs that started by ``trained_until`` and predict ``failure_risk`` for later ones."""
    finished = runs.where(col("state").isin(SUCCESS, FAILED)).withColumns(
        {"failed": col("state") == FAILED, "timing": _timing_category()}
    )
    is_training = col("start_time") <= timestamp_literal(trained_until)
    train_df = finished.where(is_training)
    overall_rate = train_df.selectExpr("coalesce(avg(int(failed)), 0.5)").first()[0]
    prior = _select_best_prior(
        train_df,
        overall_rate,
        tested_after=subtract_duration(trained_until, RUN_LOOKBACK),
    )

    run_counts = train_df.groupBy("dag_id", "timing").agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )
    job_rates = run_counts.groupBy("dag_id").agg(
        prior.rate(F.sum("failures"), F.sum("runs")).alias("rate")
    )
    # Safe to broadcast: there are only three timing categories.
    timing_odds = broadcast(_odds_by_timing(run_counts, prior))

    rate = coalesce("rate", lit(overall_rate))
    odds = coalesce("odds", lit(1.0))
    return (
        lookup(finished.where(~is_training), job_rates, ["dag_id"])
        .join(timing_odds, "timing", "left")
        .select(
            "id",
            "dag_id",
            "failed",
            (rate * odds / (rate * odds + (1 - rate))).alias("failure_risk"),
        )
    )


def _timing_category() -> Column:
    is_scheduled = substring_index("dag_id", SITE_SEPARATOR, 1).isin(*SCHEDULES)
    is_late = minute("start_time") >= LATE_FROM_MINUTE
    return when(~is_scheduled, "manual").when(is_late, "late").otherwise("punctual")


def _select_best_prior(
    train_df: DataFrame, overall_rate: float, tested_after: datetime
) -> _Prior:
    is_test = col("start_time") > timestamp_literal(tested_after)
    failed = col("failed")
    job_counts = train_df.groupBy("dag_id").agg(
        count_if(~is_test).alias("runs"),
        count_if(~is_test & failed).alias("failures"),
        count_if(is_test & failed).alias("test_failures"),
        count_if(is_test & ~failed).alias("test_successes"),
    )

    def squared_error(prior: _Prior) -> Column:
        risk = prior.rate(col("failures"), col("runs"))
        return zeroifnull(
            F.sum(
                col("test_failures") * (1 - risk) ** 2 + col("test_successes") * risk**2
            )
        )

    priors = [_Prior(overall_rate, runs) for runs in PRIOR_RUNS]
    # Skip jobs with no earlier runs: every prior gives them the overall rate, so they don't affect the choice.
    errors = list(job_counts.where("runs > 0").agg(*map(squared_error, priors)).first())
    return priors[errors.index(min(errors))]


def _odds_by_timing(run_counts: DataFrame, prior: _Prior) -> DataFrame:
    """Return each timing category's odds ratio: observed failure odds over those expected from job rates alone."""
    job_window = Window.partitionBy("dag_id")
    rate = prior.rate(
        F.sum("failures").over(job_window), F.sum("runs").over(job_window)
    )

    def smoothed_odds(failures_col: str) -> Column:
        return (F.sum(failures_col) + PRIOR_OUTCOMES) / (
            F.sum("runs") - F.sum(failures_col) + PRIOR_OUTCOMES
        )

    expected = run_counts.withColumn("expected", rate * col("runs"))
    return expected.groupBy("timing").agg(
        (smoothed_odds("failures") / smoothed_odds("expected")).alias("odds")
    )
