import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, to_json, transform

from quayside.functions import json_values as json
from quayside.functions.csv_text import split_fields, split_records
from quayside.functions.numbers import (
    exact_mean,
    fit,
    parse_number,
    percent_change,
    percentage,
    size_label,
)
from quayside.functions.times import as_utc, parse_time
from quayside.operators.union import literal_rows
from tests.tables import parse_utc


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(function, inputs, data_type="string"):
        df = literal_rows(spark, [(value,) for value in inputs], f"value {data_type}")
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_parse_time_accepts_rfc_2822_and_iso_8601(apply):
    timestamp = parse_utc("2026-05-31 06:01:40")
    cases = {
        "Sun, 31 May 2026 06:01:40 +0000": timestamp,
        "Sun, 31 May 2026 01:31:40 -0430": timestamp,
        "Sun, 31 May 2026 06:01:40 -0000": timestamp,
        "31 May 2026 06:01:40 GMT": timestamp,
        "sun,31 may 2026  01:01:40 EST (winter)": timestamp,
        "Sun, 31 May 2026 06:01:40": timestamp,
        "Sun, 31 May 2026 06:01:40 Z": timestamp,
        "Sun, 31 May 26 06:01:40 +0000": timestamp,
        "Mon, 31 May 99 06:01:40 +0000": timestamp.replace(year=1999),
        "Mon, 1 Jun 2026 06:01 +0000": parse_utc("2026-06-01 06:01"),
        "2026-05-31T06:01:40Z": timestamp,
        "2026-05-31T09:01:40+03:00": timestamp,
        "2026-05-31T09:31:40+0330": timestamp,
        "2026-05-31T09:01:40+03": timestamp,
        "2026-05-31 06:01:40": timestamp,
        "20260531T060140Z": timestamp,
        "2026-05-31T06:01Z": parse_utc("2026-05-31 06:01"),
        "2026-05-31T06:01:40,5": parse_utc("2026-05-31 06:01:40.5"),
        "2026-05-31T06:01:40.123456789Z": parse_utc("2026-05-31 06:01:40.123456"),
        "2026-05-31": parse_utc("2026-05-31"),
        "2026-151T06:01:40Z": timestamp,
        "2026-05-31T24:00:00Z": parse_utc("2026-06-01"),
        "Sun, 31 May 2026 23:59:60 +0000": parse_utc("2026-06-01"),
        "2026-05-31T01:59:60+02:00": parse_utc("2026-05-31"),
        "20260531T235960Z": parse_utc("2026-06-01"),
        "2026-05-31T24:00Z": parse_utc("2026-06-01"),
        "20260531T24+02": parse_utc("2026-05-31 22:00"),
        "2026-W22-7T06:00:00Z": parse_utc("2026-05-31 06:00"),
        "2026W227T060140Z": timestamp,
        "2026-W01-1": parse_utc("2025-12-29"),
        "2026-W53-7": parse_utc("2027-01-03"),
        "2026151": parse_utc("2026-05-31"),
        "2026-05-31T06,5Z": parse_utc("2026-05-31 06:30"),
        "2026-05-31T08:01.25+02:00": parse_utc("2026-05-31 06:01:15"),
    }
    assert dict(zip(cases, apply(parse_time, cases), strict=True)) == cases


def test_parse_time_returns_null_for_invalid_input(apply):
    inputs = [
        None,
        "",
        "now",
        "2026",
        "2026-05",
        "06:01:40",
        "2026-02-30T00:00:00",
        "31 Mai 2026 06:01",
        "1780207300",
    ]
    inputs += [
        "2025-W53-1",
        "2026-W00-1",
        "2026-W22-8",
        "2026-W227",
        "2026-05-31T24:00:01",
        "2026-05-31T06:01:60",
    ]
    inputs += [
        "2026-05-31T25:00:00",
        "2026-05-31T06:01:40 tomorrow",
        "Sun, 31 Jun 2026 06:01:40 +0000",
    ]
    inputs += ["0000-01-01T00:00:00Z", "+12026-05-31", "1 Jan 0000 00:00 +0000"]
    assert apply(parse_time, inputs) == [None] * len(inputs)


def test_naive_datetime_is_treated_as_utc():
    assert as_utc(datetime(2026, 6, 1, 7)) == as_utc(
        datetime.fromisoformat("2026-06-01T10:00+03:00")
    )


def test_size_labels_change_unit_after_rounding(apply):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        999_999_999: "954 MB",
        2**63 - 1: "8192 PB",
        None: None,
    }
    assert apply(size_label, cases, "bigint") == list(cases.values())


def test_fit_rounds_halves_away_from_zero_and_nulls_overflow(apply):
    numbers = [Decimal("2.5"), Decimal("-2.5"), Decimal("2.4999"), Decimal(2**31)]
    assert apply(lambda value: fit(value, "int"), numbers, "decimal(20,4)") == [
        3,
        -3,
        2,
        None,
    ]


def test_parse_number_handles_extreme_exponents(apply):
    cases = {
        "1e2147483647": None,
        "1E+99999999999": None,
        "-1e-2147483648": 0,
        "0e50": 0,
        "0.5E1": 5,
        "xe-99999": None,
    }
    assert apply(lambda text: parse_number(text, "decimal(20,4)"), cases) == list(
        cases.values()
    )


def test_exact_mean_avoids_double_rounding(spark):
    # The exact mean is 0.00499975, which Spark's avg rounds to 0.005000.
    cents_df = spark.range(20_001).selectExpr(
        "cast(if(id < 10000, 0.01, 0) as decimal(10,2)) as value"
    )
    assert cents_df.agg(exact_mean("value", "decimal(10,2)")).first()[0] == 0


def test_percentage_and_percent_change(apply):
    assert apply(
        lambda total: percentage(lit(1), total, "int"), [8, 200, 201, 0], "bigint"
    ) == [13, 1, 0, None]
    changes = apply(
        lambda previous: percent_change(lit(-4), previous), [-4, -2, 0, None], "bigint"
    )
    assert list(map(str, changes)) == ["0.0", "100.0", "None", "None"]


def test_malformed_json_parses_to_null(spark):
    # The malformed bodies are synthetic.
    malformed = [
        None,
        "",
        " ",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1,}',
        "{'a':1}",
    ]
    malformed += ['{"a":NaN}', '{"a":01}', '{"a":1', "[1", '["a', '{"a":"two\nlines"}']
    malformed += ["{1e5:1}", "[1e]", "[1e5 1]", "[01e5]", "[+1e5]", "[1.e5]"]
    malformed += [f"{body}{' ' * 3_000}" for body in malformed]
    bodies_df = literal_rows(
        spark, [(body,) for body in [*malformed, ' {"a":1,\n"a":2}\n']], "body string"
    )
    documents_df = json.with_envelope(bodies_df).select(
        to_json(json.unwrap(col("envelope")))
    )
    assert [text for (text,) in documents_df.collect()] == [None] * len(malformed) + [
        '{"a":2}'
    ]


FIELDS = st.text(st.sampled_from('a1 ,"\n\r\\\té\U0001f33e'), max_size=6)
FILES = st.tuples(
    st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=5),
    st.sampled_from(["\n", "\r\n"]),
)


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(FILES, min_size=10, max_size=30))
def test_csv_round_trip(apply, files):
    bodies = []
    for records, line_terminator in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(records)
        bodies.append(buffer.getvalue())
    parsed = apply(lambda body: transform(split_records(body), split_fields), bodies)
    assert parsed == [records for records, _ in files]


def test_csv_edge_cases(apply):
    long_field = 'a""\n,' * 200_000
    cases = {
        '\ufeff"a",b\n\n\r\n1,\ufeff2': [["a", "b"], ["1", "\ufeff2"]],
        'size,part\n5" pipe,x\n6" pipe,y\n': [
            ["size", "part"],
            ['5" pipe', "x"],
            ['6" pipe', "y"],
        ],
        " \n,\n": [[" "], ["", ""]],
        f'"{long_field}",z': [[long_field.replace('""', '"'), "z"]],
    }
    assert apply(
        lambda body: transform(split_records(body), split_fields), cases
    ) == list(cases.values())
