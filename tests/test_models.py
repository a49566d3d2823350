"""Tests for approximate queries and models, checked against error bounds and held-out data instead of exact results."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quayside.models.clusters import cluster_economic_profiles
from quayside.models.failure_risk import score_runs
from quayside.models.gap_estimates import estimate_gaps
from quayside.models.rate_anomalies import pair_profiles, score_rates
from quayside.models.size_forecast import forecast_sizes
from quayside.queries import AS_OF, countries, operations, rates
from quayside.schemas import (
    JOB_RUNS,
    PROD_INDICATORS,
    PROD_RATES,
    STAGED_RATES,
    TABLE_STATS,
)
from quayside.sources.tables import read_table
from tests.comparison import connect_duckdb
from tests.tables import make_df, values

A_WEEK_AGO = AS_OF - timedelta(days=7)


@pytest.fixture(params=["odd rows", "sf0.01", "sf0.1"])
def export(request, sample_data, odd_export):
    return odd_export if request.param == "odd rows" else sample_data / request.param


def test_duration_percentiles_are_within_rank_tolerance(spark, export):
    sql = """SELECT dag_id, list(duration_seconds ORDER BY duration_seconds) FROM job_runs
             WHERE state = 'success' AND duration_seconds IS NOT NULL GROUP BY ROLLUP (dag_id)"""
    durations = dict(connect_duckdb(export).sql(sql).fetchall())
    estimates = operations.run_duration_percentiles(spark, str(export)).collect()
    assert len(estimates) == len(durations)
    for dag_id, n, *percentiles in estimates:
        assert n == len(durations[dag_id])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n) + 1
            assert estimate in durations[dag_id][max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_counts_are_within_tolerance(spark, export):
    sql = """SELECT extraction_timestamp::DATE, count(*), count(DISTINCT (base_currency, target_currency)),
                 count(DISTINCT (base_currency, target_currency, extraction_timestamp, rate))
             FROM staged_rates GROUP BY 1 ORDER BY 1 NULLS FIRST"""
    estimates = values(rates.staging_distinct_estimates(spark, str(export)))
    for estimated, exact in zip(
        estimates, connect_duckdb(export).sql(sql).fetchall(), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def assert_clusters_converged(indicators_df, clustered_df):
    joined_pdf = indicators_df.join(clustered_df, ["country_code", "year"]).toPandas()
    has_features = "gdp_usd > 0 and population_total > 0 and inflation_rate + unemployment_rate is not null"
    assert (
        len(joined_pdf)
        == clustered_df.count()
        == indicators_df.where(has_features).count()
    )
    log_gdp_per_capita = np.log(
        joined_pdf.gdp_usd.astype(float) / joined_pdf.population_total
    )
    points = np.column_stack(
        [
            log_gdp_per_capita,
            joined_pdf.inflation_rate.astype(float),
            joined_pdf.unemployment_rate.astype(float),
        ]
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )

    n_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(joined_pdf.cluster) == set(range(n_clusters))
    centroids = np.array(
        [
            points[joined_pdf.cluster == cluster].mean(axis=0)
            for cluster in range(n_clusters)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(joined_pdf)), joined_pdf.cluster]
    assert joined_pdf.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99


def test_clusters_converge(spark, export):
    indicators_df = read_table(spark, str(export), PROD_INDICATORS)
    assert_clusters_converged(
        indicators_df, countries.country_clusters(spark, str(export))
    )


@pytest.mark.parametrize(
    "inflation",
    [[0.1], [0.1] * 7, [0.1, 0.1, 0.1, 5], [0.1] * 3000 + [0.1001, 0.1002, 900_000]],
)
def test_clusters_converge_with_few_distinct_points(spark, inflation):
    base_row = {
        "country_code": "A",
        "gdp_usd": 10,
        "population_total": 3,
        "unemployment_rate": 0.7,
    }
    indicators_df = make_df(
        spark,
        PROD_INDICATORS,
        [base_row | {"year": n, "inflation_rate": v} for n, v in enumerate(inflation)],
    )
    assert_clusters_converged(indicators_df, cluster_economic_profiles(indicators_df))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_risk_beats_smoothed_per_job_baseline(spark, sample_data, scale):
    sql = "SELECT *, state = 'failed' AS failed FROM job_runs WHERE state IN ('success', 'failed')"
    finished_pdf = connect_duckdb(sample_data / scale).sql(sql).df()
    train_pdf = finished_pdf[finished_pdf.start_time <= A_WEEK_AGO]
    scored_pdf = operations.run_failure_risk(spark, str(sample_data / scale)).toPandas()
    assert sorted(scored_pdf.id) == sorted(
        finished_pdf[finished_pdf.start_time > A_WEEK_AGO].id
    )

    job_stats = (
        train_pdf.groupby("dag_id")
        .failed.agg(["sum", "count"])
        .reindex(scored_pdf.dag_id, fill_value=0)
    )
    baseline = (
        (job_stats["sum"] + 10 * train_pdf.failed.mean()) / (job_stats["count"] + 10)
    ).to_numpy()
    assert scored_pdf.failure_risk.between(0, 1).all()
    assert np.mean((scored_pdf.failure_risk - scored_pdf.failed) ** 2) < np.mean(
        (baseline - scored_pdf.failed) ** 2
    )


def test_failure_risk_does_not_leak_future_outcomes(spark, odd_export):
    runs_df = read_table(spark, str(odd_export), JOB_RUNS)
    is_later_success = (col("start_time") > A_WEEK_AGO) & (col("state") == "success")
    relabelled_df = runs_df.withColumn(
        "state", when(is_later_success, "failed").otherwise(col("state"))
    )
    risks = [
        dict(values(score_runs(df, A_WEEK_AGO), "id", "failure_risk"))
        for df in (runs_df, relabelled_df)
    ]
    assert risks[0] == pytest.approx(risks[1])


@pytest.mark.parametrize(
    ("history", "risk"), [([], 0.5), (["failed"], 1), (["success"], 0)]
)
def test_failure_risk_of_an_unseen_job(spark, history, risk):
    train_rows = [
        {"dag_id": "old", "state": state, "start_time": A_WEEK_AGO} for state in history
    ]
    runs_df = make_df(
        spark,
        JOB_RUNS,
        [*train_rows, {"dag_id": "new", "state": "failed", "start_time": AS_OF}],
    )
    assert values(score_runs(runs_df, A_WEEK_AGO), "failure_risk") == [risk]


def relative_mae(indicators_df):
    """Return the model's mean absolute error on held-out years, relative to a per-country mean baseline."""
    train_pdf = (
        indicators_df.where("year < 2024")
        .selectExpr("country_code", "double(unemployment_rate) as rate")
        .toPandas()
    )
    test_pdf = estimate_gaps(indicators_df, "unemployment_rate", 2024).toPandas()
    assert (
        np.isfinite(test_pdf.estimate).all()
        and len(test_pdf) == indicators_df.count() - train_pdf.rate.count()
    )
    test_pdf = test_pdf.dropna()
    baseline = test_pdf.country_code.map(
        train_pdf.groupby("country_code").rate.mean()
    ).fillna(train_pdf.rate.mean())
    actual = test_pdf.actual.astype(float)
    return (test_pdf.estimate - actual).abs().mean() / (baseline - actual).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_gap_estimates_are_comparable_to_country_mean_baseline(
    spark, sample_data, scale
):
    assert (
        relative_mae(read_table(spark, str(sample_data / scale), PROD_INDICATORS))
        <= 1.05
    )


def test_gap_estimates_beat_baseline_on_random_walks(spark):
    rng, rows = Random(4), []
    for country in range(30):
        rate = rng.uniform(10, 30)
        for year in range(2000, 2026):
            rate += rng.gauss(0, 0.5)
            rows.append(
                {
                    "country_code": str(country),
                    "year": year,
                    "unemployment_rate": round(rate, 4),
                }
            )
    assert relative_mae(make_df(spark, PROD_INDICATORS, rows)) < 0.7


def test_gap_estimates_do_not_leak_held_out_years(spark):
    rows = [
        ("A", 2023, 5),
        ("A", 2024, 50),
        ("A", 2025, None),
        ("NEW", 2024, 70),
        ("NEW", 2020, None),
    ]
    columns = ("country_code", "year", "unemployment_rate")
    indicators_df = make_df(
        spark, PROD_INDICATORS, [dict(zip(columns, row, strict=True)) for row in rows]
    )
    assert (
        values(estimate_gaps(indicators_df, "unemployment_rate", 2024), "estimate")
        == [5] * 4
    )
    assert (
        values(estimate_gaps(indicators_df, "unemployment_rate", 2000), "estimate")
        == [None] * 5
    )


def test_size_forecasts(spark):
    def make_size_history(name, sizes_by_age):
        table_key = {"schema_name": "staging", "table_name": name}
        return [
            table_key
            | {"recorded_at": AS_OF - timedelta(age), "table_size_bytes": size}
            for age, size in sizes_by_age
        ]

    stats = make_size_history("constant", [(age * 0.37, 10**9) for age in range(49)])
    stats += make_size_history(
        "growing", [(2, 100), (1, 110), (0, 120)]
    ) + make_size_history("one time", [(1, 5), (1, 6)])
    forecasts_df = forecast_sizes(make_df(spark, TABLE_STATS, stats), AS_OF)
    assert values(forecasts_df, "table_name", "forecast_bytes", "will_warn") == [
        ("constant", 10**9, True),
        ("growing", pytest.approx(420), False),
        ("one time", None, None),
    ]


def test_anomaly_scores_adapt_to_each_pair_and_ignore_outliers_in_history(spark):
    rng = Random(6)

    def make_quotes(target, daily_rates):
        pair = {"base_currency": "USD", "target_currency": target}
        return [
            pair
            | {
                "rate": round(rate, 6),
                "effective_date": date(2026, 4, 1) + timedelta(day),
            }
            for day, rate in enumerate(daily_rates)
        ]

    history = make_quotes("PEG", [2] * 30 + [200, 0, -2]) + make_quotes(
        "WLD", [rng.lognormvariate(0, 0.1) for _ in range(40)]
    )
    history += make_quotes("OLD", [1.01**day for day in range(240)]) + make_quotes(
        "TWO", [5, 5.01]
    )
    cases = [
        ("OLD", 1, "usual"),
        ("OLD", round(1.01**239, 6), "usual"),
        ("TWO", 5, "usual"),
        ("TWO", 500, "suspect"),
        ("PEG", 2.01, "usual"),
        ("PEG", 2.3, "suspect"),
        ("PEG", 0, "not_positive"),
        ("WLD", 1.15, "usual"),
        ("WLD", 100, "suspect"),
        ("WLD", 0.01, "suspect"),
        ("NEW", 1, "no_history"),
    ]
    staged = [
        {"base_currency": "USD", "target_currency": target, "rate": rate}
        for target, rate, _ in cases
    ]
    scored_df = score_rates(
        make_df(spark, STAGED_RATES, staged),
        pair_profiles(make_df(spark, PROD_RATES, history)),
    )
    assert [verdict for _, verdict in values(scored_df, "id", "verdict")] == [
        verdict for *_, verdict in cases
    ]


def test_anomaly_scores_flag_large_errors_with_few_false_positives(spark, sample_data):
    scored_pdf = (
        rates.rate_anomaly_scores(spark, str(sample_data / "sf0.01"))
        .where("score is not null")
        .toPandas()
    )
    rate = scored_pdf.rate.astype(float)
    log_deviation = np.abs(
        np.log(
            rate
            / rate.groupby(
                [scored_pdf.base_currency, scored_pdf.target_currency]
            ).transform("median")
        )
    )
    assert set(scored_pdf.verdict[log_deviation > 1]) == {"suspect"}
    assert np.mean(scored_pdf.verdict[log_deviation < 1] == "suspect") < 0.01
