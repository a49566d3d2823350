"""Tests for individual report rules and the physical plan properties that reports need to scale."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from quayside import schemas
from quayside.plans import indicators, metrics, page_quality, rates, runs, schedule
from quayside.policy import INDICATORS
from quayside.queries import AS_OF, streams, trial_runs
from quayside.queries.index import all_queries
from quayside.sources.indicator_pages import parse_indicator_records
from tests.odd_rows import make_page_body, make_indicator_record
from tests.tables import parse_utc, make_df, get_physical_plan, values

GDP, POPULATION, *_ = INDICATORS
REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ not in (trial_runs.__name__, streams.__name__)
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_data, name):
    plan = get_physical_plan(REPORTS[name](spark, str(sample_data / "sf0.001")))
    assert not [
        node for node in ("Pandas", "CartesianProduct", "NestedLoop") if node in plan
    ]
    # The only Python UDF allowed is the fallback for long bodies that Spark's parser rejects.
    assert plan.count("Python") == plan.count(
        "BatchEvalPython [parse_refused_body(CASE WHEN (isnull(envelope"
    )


def test_closing_rates_push_down_lookback_filter_and_shuffle_once(
    spark, sample_data, settings_for_test
):
    settings_for_test({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        REPORTS["rates_latest_daily"](spark, str(sample_data / "sf0.001"))
    )
    assert "GreaterThan(extraction_timestamp" in plan and "raw_response" not in plan
    assert plan.count("Exchange") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    ["landed_rates", "rate_batch_gate", "indicator_record_errors", "users_current"],
)
def test_bodies_are_parsed_once(spark, sample_data, name):
    plan = get_physical_plan(REPORTS[name](spark, str(sample_data / "sf0.001")))
    assert plan.count("parseJson") == 1
    # User files are also split as text with from_json, but only when a field contains an object or array.
    assert (
        plan.count("from_json(ArrayType")
        == plan.count("THEN from_json(ArrayType")
        == (name == "users_current")
    )
    assert ("from_json" in plan) == (name == "users_current")


def test_top_n_limit_is_applied_before_shuffle(spark, sample_data):
    plan = get_physical_plan(
        REPORTS["run_history"](spark, str(sample_data / "sf0.001"))
    )
    assert "TakeOrderedAndProject" in plan and "100, Partial" in plan


def make_landed_pages(spark, rows):
    return make_df(
        spark,
        schemas.INDICATOR_PAGES,
        [{"endpoint": "indicator", "page_no": 1} | row for row in rows],
    )


def test_batch_verdicts(spark):
    batches = {
        "valid": [
            (
                GDP,
                [make_indicator_record(), make_indicator_record(countryiso3code="SAU")],
            ),
            (POPULATION, [make_indicator_record(value=None)]),
        ],
        "empty": [(GDP, [])],
        "no country": [
            (GDP, [make_indicator_record(countryiso3code=...)]),
            (POPULATION, [make_indicator_record()]),
        ],
        "one indicator": [(GDP, [make_indicator_record()]), (POPULATION, [])],
        "null indicator": [
            (GDP, [make_indicator_record()]),
            (None, [make_indicator_record()]),
        ],
    }
    pages_df = make_landed_pages(
        spark,
        [
            {
                "batch_id": batch_id,
                "requested_indicator": code,
                "body": make_page_body(records),
            }
            for batch_id, requests in batches.items()
            for code, records in requests
        ],
    )
    assert values(
        page_quality.batch_verdicts(parse_indicator_records(pages_df), pages_df)
    ) == [
        ("empty", 0, 0, 0, False),
        ("no country", 2, 2, 1, False),
        ("null indicator", 2, 2, 1, False),
        ("one indicator", 1, 1, 0, False),
        ("valid", 3, 2, 0, True),
    ]


def test_page_gaps_match_set_based_reference(spark):
    rng, rows, expected = Random(8), [], []
    for batch_index in range(60):
        declared_page_count = rng.choice([1, 61, 62, 63, 124, 125, 200, 2**63 - 1])
        landed_pages = set(
            range(rng.choice([1, 1, 1, 63]), rng.choice([63, 64, 125, 201]))
        )
        landed_pages -= rng.choice([set(), {1}, {62}, {63}, set(range(63, 125))])
        landed_pages |= rng.choice([{0}, {-(2**31)}, {2**31 - 1}])
        rows += [
            {
                "batch_id": f"{batch_index:02}",
                "page_no": page_no,
                "body": make_page_body([], declared_page_count),
            }
            for page_no in landed_pages
        ]
        first_missing = next(
            (
                page_no
                for page_no in range(1, min(declared_page_count, 300) + 1)
                if page_no not in landed_pages
            ),
            None,
        )
        expected.append(
            (
                f"{batch_index:02}",
                declared_page_count,
                sum(1 <= n <= declared_page_count for n in landed_pages),
                first_missing,
                first_missing is None,
            )
        )
    gaps_df = page_quality.find_page_gaps(make_landed_pages(spark, rows))
    assert values(gaps_df.drop("requested_indicator", "n_unusable")) == expected


def test_computes_gdp_per_capita_from_observations(spark):
    observations = [
        ("EGY", GDP, 4 * 10**11),
        ("EGY", GDP, 3 * 10**11),
        ("SAU", GDP, 10**12),
    ]
    observations += [("EGY", POPULATION, 103_999_999.5)]
    staged = [
        {"country_code": c, "indicator_code": code, "year": 2023, "value": value}
        for c, code, value in observations
    ]
    pivoted_df = indicators.pivot_max_values(
        make_df(spark, schemas.STAGED_INDICATORS, staged)
    )
    assert values(pivoted_df, "country_code", "gdp_usd", "population_total") == [
        ("EGY", 4 * 10**11, 104_000_000),
        ("SAU", 10**12, None),
    ]
    assert values(
        metrics.compute_gdp_per_capita_metrics(pivoted_df, AS_OF),
        "metric_name",
        "metric_value",
    ) == [("gdp_per_capita_EGY_2023", Decimal("3846.1538"))]


def test_recompute_metrics_preserves_existing_lineage(spark):
    lineages = {
        "gdp_per_capita_A_1": ["x", "x", None],
        "gdp_per_capita_A_2": None,
        "other": ["x", "x"],
    }
    metrics_df = make_df(
        spark,
        schemas.PROD_METRICS,
        [{"metric_name": n, "source_tables": s} for n, s in lineages.items()],
    )
    country = {"country_code": "A", "gdp_usd": 1, "population_total": 1}
    indicators_df = make_df(
        spark, schemas.PROD_INDICATORS, [country | {"year": year} for year in (1, 2, 3)]
    )
    recomputed = values(
        metrics.recompute_metrics(metrics_df, indicators_df, AS_OF),
        "metric_name",
        "source_tables",
    )
    new_lineage = [metrics.COUNTRY_TABLE_LINEAGE]
    assert [sources for _, sources in recomputed] == [
        ["x", "x", None],
        None,
        new_lineage,
        ["x", "x"],
    ]


def test_closing_rates_break_timestamp_ties_by_payload_id_before_row_id(spark):
    base_row = {
        "base_currency": "USD",
        "target_currency": "EUR",
        "extraction_timestamp": AS_OF,
    }
    staged = [
        base_row | {"payload_id": payload_id, "rate": rate}
        for payload_id, rate in ((9, 1), (8, 2), (None, 3))
    ]
    assert values(
        rates.get_closing_rates(make_df(spark, schemas.STAGED_RATES, staged)), "rate"
    ) == [1]


def test_cross_rate_tolerance_is_inclusive(spark):
    quotes = [("A", "USD", 0.1)]
    for target, rate in {
        "LO": 0.297,
        "HI": 0.303,
        "LO!": 0.29699999,
        "HI!": 0.30300001,
    }.items():
        quotes += [("USD", target, 3), ("A", target, rate)]
    base_row = {"effective_date": date(2026, 5, 1)}
    prod_rates_df = make_df(
        spark,
        schemas.PROD_RATES,
        [
            base_row | {"base_currency": b, "target_currency": t, "rate": r}
            for b, t, r in quotes
        ],
    )
    assert values(
        rates.find_cross_rate_mismatches(prod_rates_df), "target_currency"
    ) == ["HI!", "LO!"]


def test_ninety_percent_success_rate_is_unhealthy(spark):
    job_runs = [
        {"dag_id": dag_id, "state": "success"} for dag_id in ["nine"] * 9 + ["ten"] * 10
    ]
    job_runs += [{"dag_id": "nine"}, {"dag_id": "ten"}]
    scorecard_df = runs.build_scorecard(make_df(spark, schemas.JOB_RUNS, job_runs))
    assert values(scorecard_df, "dag_id", "success_pct", "is_healthy") == [
        ("nine", 90, False),
        ("ten", 91, True),
    ]


def test_schedule_slot_is_missed_only_after_it_ends(spark):
    start_times = ["2026-05-28 07:00:00", "2026-05-30 06:59:59"]
    runs_df = make_df(
        spark,
        schemas.JOB_RUNS,
        [
            {"dag_id": "load_warehouse__a", "start_time": parse_utc(time)}
            for time in start_times
        ],
    )
    assert values(schedule.find_missed_slots(runs_df, AS_OF), "due_at") == [
        parse_utc("2026-05-30 07:00"),
        parse_utc("2026-05-31 07:00"),
    ]
    assert values(
        schedule.find_missed_slots(runs_df, parse_utc("2026-06-01 06:59:59")), "due_at"
    ) == [parse_utc("2026-05-30 07:00")]
