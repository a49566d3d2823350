"""Boundary tests for report rules, using small synthetic inputs and hand-calculated expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from quayside import schemas
from quayside.policy import INDICATORS
from quayside.queries import AS_OF, countries, landing, operations, rates
from tests.odd_rows import (
    MICROSECOND,
    make_page_body,
    make_rate_body,
    make_indicator_record,
)
from tests.tables import parse_utc, values, write_export

GDP, POPULATION, INFLATION, UNEMPLOYMENT = INDICATORS
T1, T2, T3 = (parse_utc(f"2026-05-31 0{hour}:00") for hour in (1, 2, 3))
QUOTE_COLUMNS = "base_currency target_currency effective_date rate"


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that takes each input table as a space-separated header followed by rows."""

    def run_query(query, **tables):
        rows_by_table = {
            getattr(schemas, name.upper()): [
                dict(zip(columns.split(), row, strict=True)) for row in rows
            ]
            for name, (columns, *rows) in tables.items()
        }
        return values(query(spark, str(write_export(tmp_path, rows_by_table))))

    return run_query


def may_date(day):
    return date(2026, 5, day)


def test_run_overview_rounds_half_up_and_is_case_sensitive(report):
    runs = ["dag_id state", ("a", "success"), ("A", "SUCCESS"), *[("a", None)] * 14]
    assert report(operations.run_overview, job_runs=runs) == [
        (16, 1, Decimal("6.3"), 2)
    ]


def test_run_health_seven_day_cutoff_is_exclusive(report):
    cutoff = AS_OF - timedelta(days=7)
    runs = [
        "dag_id state duration_seconds end_time recorded_at",
        ("a", "failed", 50, T3, cutoff),
        ("a", "failed", 50, T3, None),
        ("a", "failed", -0.01, T1, cutoff + MICROSECOND),
        ("a", "failed", -0.02, T2, AS_OF + timedelta(days=9)),
        ("a", "failed", None, None, AS_OF),
        ("a", None, None, None, AS_OF),
    ]
    expected = [("a", None, 1, 0, None), ("a", "failed", 3, Decimal("-0.02"), T2)]
    assert report(operations.run_health, job_runs=runs) == expected


def test_runs_by_state_excludes_null_states(report):
    runs = [
        "dag_id state",
        ("a", "ok"),
        ("a", "ok"),
        ("b", "ok"),
        ("b", "OK"),
        ("c", None),
    ]
    expected = [
        (None, "OK", 1),
        (None, "ok", 3),
        ("a", "ok", 2),
        ("b", "OK", 1),
        ("b", "ok", 1),
    ]
    assert report(operations.runs_by_state, job_runs=runs) == expected


def test_run_retries_use_terminal_record_of_last_attempt(report):
    runs = [
        "dag_id run_id state start_time end_time",
        ("a", "saved", "success", T2, T3),
        ("a", "saved", "running", T2, None),
        ("a", "saved", "failed", T1, T2),
        ("a", "tied", "failed", None, None),
        ("a", "tied", None, None, None),
        ("a", None, "failed", T1, T2),
    ]
    assert report(operations.run_retries, job_runs=runs) == [
        ("a", "saved", 3, 2, T1, T3, "success", True),
        ("a", "tied", 2, 0, None, None, None, False),
    ]


def test_stuck_runs_have_no_matching_terminal_record(report):
    hour_ago = AS_OF - timedelta(hours=1)
    terminal_records = {
        "no run id": (None, "success", T2, T3),
        "no start": ("r", "failed", None, T3),
        "no state": ("r", None, T2, T3),
        "no times": ("r", "success", None, None),
        "hung retry": ("r", "failed", T1, T2 - MICROSECOND),
        "hung, other run": ("s", "success", T1, T3),
    }
    runs = [
        "dag_id run_id state start_time end_time",
        *((dag_id, *record) for dag_id, record in terminal_records.items()),
    ]
    runs += [(dag_id, "r", "running", T2, None) for dag_id in terminal_records]
    runs += [("just begun", "r", "running", hour_ago, None)]
    runs += [("hung", None, "running", hour_ago - MICROSECOND, None)] * 2
    assert [row[0] for row in report(operations.stuck_runs, job_runs=runs)] == [
        "hung",
        "hung retry",
        "hung, other run",
    ]


def test_loads_require_prior_successful_extract_for_same_site_and_day(report):
    midnight = parse_utc("2026-05-31")
    runs = [
        "dag_id state start_time end_time",
        ("load_warehouse__a", "failed", T1, None),
        ("load_warehouse__a", "success", T2, None),
        ("load_warehouse__A", None, T3, None),
        ("load_warehouse__a", "success", None, None),
        ("extract_rates__a", "success", None, midnight - MICROSECOND),
        ("extract_rates__a", "failed", None, midnight),
        ("extract_rates__a", "success", None, T2),
    ]
    expected = [(1, "a", T1, midnight - MICROSECOND), (3, "A", T3, None)]
    assert report(operations.loads_before_extract, job_runs=runs) == expected


def test_duration_series_keeps_thirty_runs_and_breaks_ties_by_lowest_id(report):
    runs = ["dag_id start_time duration_seconds", ("a", None, 9)]
    runs += [("a", parse_utc("2026-05-03 14:05:59"), -n) for n in range(31)]
    expected = [
        ("a", 1, "05/31 01:00", None),
        *(("a", n + 2, "05/03 14:05", -n) for n in range(29)),
    ]
    assert (
        report(operations.run_duration_series, job_runs=[*runs, ("a", T1, None)])
        == expected
    )


def test_gap_fill_forward_fills_from_prior_quarter_through_as_of_date(report):
    quotes = [
        QUOTE_COLUMNS,
        ("A", "B", date(2026, 3, 30), -1),
        ("A", "B", may_date(31), 2),
        ("A", "C", may_date(31), 0),
    ]
    filled = report(
        rates.rates_gap_fill, prod_rates=[*quotes, ("A", "C", date(2026, 6, 2), 9)]
    )
    assert len(filled) == 62 + 2 and filled[0] == (
        "A",
        "B",
        date(2026, 4, 1),
        date(2026, 3, 30),
        -1,
        2,
    )
    assert [row[-2:] for row in filled[-5:]] == [
        (-1, 61),
        (2, 0),
        (2, 1),
        (0, 0),
        (0, 1),
    ]


def test_monthly_summary_rounds_mean_half_away_from_zero(report):
    quotes = [
        QUOTE_COLUMNS,
        ("A", "B", may_date(31), "-3.00000001"),
        ("A", "B", may_date(1), 2),
        ("A", "B", date(2026, 4, 30), 0),
    ]
    assert report(rates.rates_monthly_summary, prod_rates=quotes) == [
        ("A", "B", date(2026, 4, 1), 1, 0, 0, 0, 0, 0),
        (
            "A",
            "B",
            may_date(1),
            2,
            2,
            Decimal("-3.00000001"),
            Decimal("-3.00000001"),
            2,
            Decimal("-0.50000001"),
        ),
    ]


def test_daily_change_spans_date_gaps_and_is_null_after_zero_rate(report):
    quotes = [QUOTE_COLUMNS, ("a", "B", may_date(11), 5)]
    quotes += [
        ("A", "B", may_date(day), rate)
        for day, rate in [(1, 0), (2, -4), (9, -4), (10, 1)]
    ]
    assert [row[4:] for row in report(rates.rates_daily_change, prod_rates=quotes)] == [
        (None, None, None),
        (may_date(1), 0, None),
        (may_date(2), -4, 0),
        (may_date(9), -4, -125),
        (None, None, None),
    ]


def test_rates_reconcile_within_one_percent_of_production(report):
    staged = [
        "base_currency target_currency extraction_timestamp rate",
        *[("A", "TIE", T2, 7), ("A", "TIE", T2, -101), ("A", "TIE", T1, 7)],
        *[("A", "OFF", T1, "101.00000001"), ("A", "NEW", T1, 1), ("A", "OLD", None, 1)],
    ]
    quotes = [
        QUOTE_COLUMNS,
        ("A", "TIE", may_date(31), -100),
        ("A", "OFF", may_date(31), 100),
        ("A", "OLD", may_date(31), 1),
    ]
    assert report(
        rates.rates_reconciliation, staged_rates=staged, prod_rates=quotes
    ) == [("A", may_date(31), 1, 1, 1, 1)]


def test_inverse_check_reports_pair_once_when_deviation_exceeds_one_percent(report):
    direct_quotes = [("A", "B", may_date(day), 2) for day in (1, 2, 3)]
    quotes = [
        QUOTE_COLUMNS,
        *direct_quotes,
        ("B", "A", may_date(1), 0.505),
        ("B", "A", may_date(2), 0.75),
        ("A", "A", may_date(1), 3),
    ]
    assert report(rates.rates_inverse_check, prod_rates=quotes) == [
        ("A", "B", may_date(2), 2, 0.75, 1.5)
    ]


def test_rates_board_returns_latest_rate_per_pair(report):
    quotes = [
        QUOTE_COLUMNS,
        ("A", "B", may_date(9), 0),
        ("A", "B", may_date(8), 5),
        ("A", "A", may_date(1), -1),
    ]
    assert report(rates.latest_rates_board, prod_rates=quotes) == [
        ("A", "A", may_date(1), -1),
        ("A", "B", may_date(9), 0),
    ]


def test_indicator_reconciliation_reports_revised_missing_and_out_of_range_values(
    report,
):
    staged = [
        "country_code year indicator_code extraction_timestamp value",
        *[
            ("EGY", 1, GDP, T2, 5.005),
            ("EGY", 1, GDP, T1, 9),
            ("EGY", 1, GDP, T3, None),
        ],
        *[
            ("EGY", 1, POPULATION, T1, 2.5),
            ("EGY", 1, INFLATION, T1, 1_000_000),
            ("SAU", 1, UNEMPLOYMENT, None, 4),
        ],
    ]
    prod_rows = [
        "country_code year gdp_usd population_total unemployment_rate",
        ("EGY", 1, 9, 3, 8),
    ]
    assert report(
        countries.indicators_reconciliation,
        staged_indicators=staged,
        prod_indicators=prod_rows,
    ) == [
        ("EGY", 1, "gdp_usd", Decimal("5.01"), 9),
        ("EGY", 1, "inflation_rate", 1_000_000, None),
        ("SAU", 1, "unemployment_rate", 4, None),
    ]


def test_coverage_counts_zero_but_not_null_or_out_of_range_years(report):
    observations = [(2019, 1), (2020, 0), (2020, 1), (2023, 1), (2025, None), (2026, 1)]
    staged = [
        "country_code indicator_code year value",
        *(("", GDP, *row) for row in observations),
    ]
    no_coverage_rows = [
        ("", code, 0, None, "2020,2021,2022,2023,2024,2025") for code in INDICATORS[1:]
    ]
    expected = sorted([("", GDP, 2, 2023, "2021,2022,2024,2025"), *no_coverage_rows])
    assert report(countries.indicator_coverage, staged_indicators=staged) == expected


def test_metrics_count_once_per_source_or_under_null_without_lineage(report):
    lineages = [("m", ["x", "x", None], T1), ("m", ["x", "y"], T2)]
    lineages += [("m", None, None), ("n", [], None), ("n", [None], None)]
    prod_rows = ["metric_name source_tables calculated_at", *lineages]
    expected = [(None, 3, 2, None), ("x", 2, 1, T2), ("y", 1, 1, T2)]
    assert report(countries.metrics_by_source, prod_metrics=prod_rows) == expected


def test_gdp_is_converted_at_the_latest_positive_rate(report):
    prod_rows = [
        "country_code year gdp_usd population_total",
        ("A", 1, 10, 4),
        ("B", 1, 10, 0),
        ("C", 1, None, 4),
    ]
    quotes = [
        QUOTE_COLUMNS,
        ("USD", "EUR", may_date(1), 9),
        ("USD", "EUR", may_date(2), 0.5),
    ]
    quotes += [("USD", "EUR", may_date(3), 0), ("EUR", "EGP", may_date(3), 2)]
    assert report(
        countries.gdp_in_base_currencies, prod_indicators=prod_rows, prod_rates=quotes
    ) == [
        ("A", 1, "EGP", None, None, None, None),
        ("A", 1, "EUR", may_date(2), 0.5, 5, 1.25),
        ("B", 1, "EGP", None, None, None, None),
        ("B", 1, "EUR", may_date(2), 0.5, 5, None),
    ]


def test_frequent_failing_checks_one_percent_threshold_is_inclusive(report):
    results = (
        [("most", "FAIL")] * 297 + [("just", "pass")] * 3 + [("fine", "PASS")] * 50
    )
    expected = [("just", 3, 300), ("most", 297, 300)]
    assert (
        report(
            operations.frequent_failing_checks,
            quality_checks=["check_name status", *results],
        )
        == expected
    )


def test_rows_by_schema_sums_only_latest_snapshots(report):
    stats = [
        "schema_name table_name recorded_at row_count",
        *[
            ("s", "tied", T1, 100),
            ("s", "tied", T1, 7),
            ("s", "tied", None, 100),
            ("s", "untimed", None, 2),
        ],
        *[("t", "unknown", T2, None), ("t", "unknown", T1, 100)],
    ]
    assert report(operations.rows_by_schema, table_stats=stats) == [
        ("s", 2, 9),
        ("t", 1, 0),
    ]


def test_users_current_takes_all_fields_from_latest_snapshot(report):
    snapshots = [
        (T2, [{"id": 1, "username": "lower file", "phone": "555-0100"}]),
        (
            T2,
            [
                {"id": 1, "username": "first"},
                {"id": 1, "username": "last", "email": 5},
                {"id": "2"},
            ],
        ),
        (T1, [{"id": 1, "username": "older"}]),
    ]
    files = [
        "kind landed_at body",
        *(("users", landed_at, json.dumps(users)) for landed_at, users in snapshots),
    ]
    assert report(landing.users_current, landed_files=files) == [
        (1, "last", "5", None, None, 4, T1, T2)
    ]


def test_bookings_use_latest_positive_rate_as_of_booking_date(report):
    body = "amount,currency,booked_on\n-0.05,EUR,2026-05-03\n1,EUR,2026-05-01\n2.5,USD,2026-02-30\n1.234,EUR,2026-05-02"
    files = ["kind filename body", ("csv", "f" * 255, body), ("csv", "f" * 256, body)]
    quotes = [
        QUOTE_COLUMNS,
        ("EUR", "USD", may_date(2), 0.5),
        ("EUR", "USD", may_date(3), 0),
        ("EUR", "USD", may_date(4), 9),
    ]
    assert report(
        landing.csv_amounts_in_usd, landed_files=files, prod_rates=quotes
    ) == [
        (1, 1, may_date(3), "EUR", Decimal("-0.05"), 0.5, Decimal("-0.03")),
        (1, 2, may_date(1), "EUR", 1, None, None),
        (1, 3, None, "USD", 2.5, 1, 2.5),
        (1, 4, may_date(2), "EUR", None, 0.5, None),
    ]


def test_intake_outcomes_count_rows_by_feed_and_reason(report):
    records = [
        make_indicator_record(),
        make_indicator_record(value=None),
        make_indicator_record(value="n/a"),
        make_indicator_record(countryiso3code=None),
    ]
    actual = report(
        landing.intake_outcomes,
        fx_payloads=[
            "requested_base body",
            ("USD", make_rate_body({"LONG": 1})),
            ("USD", None),
        ],
        indicator_pages=[
            "endpoint requested_indicator body",
            ("indicator", GDP, make_page_body(records)),
        ],
        landed_files=[
            "kind filename body",
            ("users", "u", '[{"id": 1}, {}]'),
            ("csv", "c", "a,b\n1,2\n3"),
        ],
    )
    assert actual == [
        *[("csv_files", "fits", 1), ("csv_files", "ragged_record", 1)],
        *[
            ("indicators", "country_code_missing", 1),
            ("indicators", "fits", 1),
            ("indicators", "value_unreadable", 1),
        ],
        *[
            ("rates", "fits", 10),
            ("rates", "invalid_document", 1),
            ("rates", "target_too_long", 1),
        ],
        *[("users", "fits", 1), ("users", "user_id_missing", 1)],
    ]


def test_constraint_violations_include_duplicate_ids(report):
    prod_rows = ["id country_code year", (1, "ÉÉÉ", 1), (1, "ÉÉÉ", 1), (1, "EGY ", 1)]
    prod_rows += [(None, "A", None), (None, "B", 1)]
    assert [
        row[1:]
        for row in report(operations.constraint_violations, prod_indicators=prod_rows)
        if row[2]
    ] == [
        ("country_code_too_long", 1),
        ("id_missing", 2),
        ("id_repeated", 2),
        ("key_repeated", 1),
        ("year_missing", 1),
    ]
