"""Generate a small export of edge cases: ties, nulls, boundary values and unusual strings.

All data is synthetic, including the user records and malformed payloads.
"""

import json
from datetime import date, timedelta
from itertools import product
from random import Random

from quayside import schemas
from quayside.policy import INDICATORS
from quayside.queries import AS_OF

MICROSECOND = timedelta(microseconds=1)
TIME_BOUNDARIES = [AS_OF - timedelta(days=days) for days in (0, 2, 7, 30)] + [
    AS_OF.replace(hour=0)
]
TIMES = [
    None,
    *(
        boundary + offset * MICROSECOND
        for boundary in TIME_BOUNDARIES
        for offset in (-1, 0, 1)
    ),
    *(
        AS_OF - timedelta(hours=hours)
        for hours in (-30, 1, 24, 25, 29, 49, 200, 800, 1000)
    ),
]
CURRENCIES = ["USD", "EUR", "EGP", "usd", "EU ", "", "Ж€Ž"]
RATES = [
    0,
    -1.5,
    "0.00000001",
    0.1,
    0.297,
    0.303,
    0.99,
    1,
    1.01,
    "1.01000001",
    3,
    100,
    "99999.99999999",
]
COUNTRIES = ["EGY", "SAU", "egy", "", "Å_1"]
NAMES = [None, "", "Zed", "alpha", "Émile", "Ａ wide", "\U0001f33e field"]
VALUES = [
    None,
    0,
    2.5,
    -2.5,
    "1.0050",
    "999999.9999",
    1_000_000,
    "9999999999999999.9999",
    7,
    42.1234,
]
JOBS = [
    *(
        f"{job}__{site}"
        for job in ("extract_rates", "load_warehouse")
        for site in ("a", "A", "", "b__c")
    ),
    *(
        "extract_indicators__a",
        "monitor_health__a",
        "monitor_health",
        "loadxwarehouse__a",
        "adhoc",
    ),
]
SIZES = [
    0,
    1,
    10239,
    10240,
    10485247,
    10485248,
    999_999_999,
    1_000_000_000,
    2**45,
    2**55,
]
BOOKING_CSV = "booked_on,currency,amount\n2026-05-30,USD,1"


def make_rate_body(rates: dict | None = None, **keys) -> str:
    """Build a valid rate payload with extra ``rates``. ``keys`` overrides fields; pass ``...`` to omit one."""
    payload = {
        "result": "success",
        "base_code": "USD",
        "time_last_update_utc": "Sun, 31 May 2026 06:01:40 +0000",
        "rates": {f"C{i}": i + 0.5 for i in range(10)} | (rates or {}),
    } | keys
    return json.dumps(
        {key: value for key, value in payload.items() if value is not ...}
    )


def make_indicator_record(**keys) -> dict:
    """Build a complete indicator record. ``keys`` overrides fields; pass ``...`` to omit one."""
    record = {
        "indicator": {"id": "X", "value": "Output"},
        "country": {"id": "EG", "value": "Nile"},
        "countryiso3code": "EGY",
        "date": "2023",
        "value": 1.5,
    } | keys
    return {key: value for key, value in record.items() if value is not ...}


def make_page_body(records: object, pages: object = 1) -> str:
    return json.dumps([{"page": 1, "pages": pages}, records])


def make_edge_case_tables(seed: int = 1) -> dict:
    """Generate rows for every exported table, sampling each column from a short list of edge-case values."""
    rng = Random(seed)

    def sample_rows(n: int, **choices: list) -> list[dict]:
        return [
            {column: rng.choice(options) for column, options in choices.items()}
            for _ in range(n)
        ]

    def sample_rows_with_unique_keys(
        fraction: float, keys: dict[str, list], **choices: list
    ) -> list[dict]:
        sampled_keys = [
            key for key in product(*keys.values()) if rng.random() < fraction
        ]
        return [
            dict(zip(keys, key, strict=True)) | sample_rows(1, **choices)[0]
            for key in sampled_keys
        ]

    non_null_times = TIMES[1:]
    update_times = [
        ...,
        None,
        "soon",
        "2026-05-30T07:00:00Z",
        "2026-05-31T23:30:00-02:00",
        "2026-05-31T06:01:40",
    ]
    extra_rates = [
        {},
        {"EUR": True, "EGP": False},
        {"EURO": 1, "EUR": 1e12},
        {"EUR": -0.000000005, "": 3},
    ]
    rate_bodies = [
        make_rate_body(rates, time_last_update_utc=time)
        for rates in extra_rates
        for time in update_times
    ]
    rate_bodies += [
        None,
        "<html>",
        make_rate_body(result="error"),
        make_rate_body({"EUR": "1.5"}),
    ]

    def random_page_body() -> str:
        records = sample_rows(
            rng.randrange(5),
            countryiso3code=[*COUNTRIES, None, ..., "LONG"],
            date=["2023", "2024", "2024", "7", "2023Q3", "", None, ...],
            value=[1, 2.5, "3.25", 1e17, 2e6, "n/a", None, ..., 0],
            id=["EGY", "EGY-OLD", "egy", "", None, 7, "SAU"],
        )
        return make_page_body(
            [make_indicator_record(**keys) for keys in records],
            rng.choice([1, 2, 3, 0, "4", None]),
        )

    def random_users_body() -> str:
        users = sample_rows(
            4,
            id=[1, 2, 3, -4, 2**63 - 1, 2**63, "5", None],
            username=["ada", "", None, "x" * 101],
            phone=["555-0100", 5550100, True, None],
            company=[{"name": "Mill"}, {"name": None}, None, "Mill"],
        )
        return json.dumps([*users, None, 3])

    def random_csv_body() -> str:
        rows = sample_rows(
            6,
            booked_on=[
                "2026-05-30",
                "2026-04-02",
                "2026-03-01",
                "2026-02-30",
                "2026-5-3",
                "",
            ],
            currency=CURRENCIES,
            amount=["1", "-0.05", "12.345", "+1", "999999999999.99", "1e2", " 1", ""],
            memo=[
                "plain",
                '"a, b"',
                '"two\nlines"',
                '"say ""hi"""',
                "back\\slash",
                "one,too many",
            ],
        )
        header = rng.choice(
            [
                "booked_on,currency,amount,memo",
                "\ufeffbooked_on,currency,amount,m",
                "a,b,c,d",
            ]
        )
        return rng.choice(["\n", "\r\n", "\n\n"]).join(
            [header, *(",".join(row.values()) for row in rows)]
        )

    dates = [
        date(2026, 4, 1) + timedelta(offset) for offset in (-17, 0, 1, 59, 60, 61, 62)
    ]
    years = [1999, 2019, 2020, 2022, 2023, 2024, 2025, 2026]
    layers = ["staging", "production", "Staging", "other"]
    tables = ["a", "b", "B", "a.b", "é", "c", "d", "e"]
    table_files = sample_rows(
        50,
        schema_name=layers,
        table_name=tables,
        size_bytes=SIZES,
        row_count=[None, 0, 5],
    )
    table_files = [
        row | {"file_path": f"file-{i}"} for i, row in enumerate(table_files)
    ]
    file_metadata = {
        "filename": ["one", "two"],
        "source": [None, "mail"],
        "landed_at": non_null_times[:3],
    }

    return {
        schemas.FX_PAYLOADS: sample_rows(
            90,
            batch_id=[f"batch-{i}" for i in range(40)],
            requested_base=["USD", "EUR", "LONG"],
            fetched_at=non_null_times,
            body=rate_bodies,
        ),
        schemas.INDICATOR_PAGES: sample_rows(
            200,
            batch_id=[f"batch-{i}" for i in range(25)],
            endpoint=["indicator", "indicator", "indicator", "country", "other"],
            requested_indicator=[*INDICATORS, None, "", "x" * 51],
            page_no=[1, 1, 2, 3, 0, 70],
            fetched_at=non_null_times,
            body=[
                None,
                "[{}]",
                "[{}, null]",
                '[{"pages": 9}, [',
                *(random_page_body() for _ in range(30)),
            ],
        ),
        schemas.LANDED_FILES: (
            sample_rows(
                20,
                kind=["users"],
                body=[None, "[]", "{}", "[{", *(random_users_body() for _ in range(9))],
                **file_metadata,
            )
            + sample_rows(
                25,
                kind=["csv"],
                body=[None, "", "a,b", *(random_csv_body() for _ in range(15))],
                **file_metadata,
            )
            + [
                {
                    "kind": "csv",
                    "filename": "é" * name_len,
                    "source": "s" * source_len,
                    "landed_at": AS_OF,
                    "body": BOOKING_CSV,
                }
                for name_len, source_len in [(255, 100), (256, 100), (255, 101)]
            ]
        ),
        schemas.STAGED_RATES: sample_rows(
            600,
            base_currency=CURRENCIES[:4],
            target_currency=CURRENCIES,
            rate=RATES,
            extraction_timestamp=TIMES,
            raw_response=[None, "{}"],
        )
        + sample_rows(
            2,
            base_currency=["NUL"],
            target_currency=["USD"],
            rate=[1],
            extraction_timestamp=[None],
        )
        + sample_rows(
            1,
            base_currency=["OLD"],
            target_currency=["USD"],
            rate=[1],
            extraction_timestamp=[TIME_BOUNDARIES[1]],
        ),
        schemas.STAGED_INDICATORS: sample_rows(
            500,
            country_code=COUNTRIES,
            country_name=NAMES,
            indicator_code=[*INDICATORS, "other", INDICATORS[0].lower()],
            year=[None, *years],
            value=VALUES,
            extraction_timestamp=TIMES,
        ),
        schemas.PROD_RATES: sample_rows_with_unique_keys(
            0.6,
            {
                "base_currency": CURRENCIES,
                "target_currency": CURRENCIES,
                "effective_date": dates,
            },
            rate=RATES,
            loaded_at=TIMES,
        ),
        schemas.PROD_INDICATORS: sample_rows_with_unique_keys(
            0.7,
            {"country_code": [*COUNTRIES, "OLD", "ZZZ"], "year": years},
            country_name=NAMES,
            gdp_usd=[None, 0, 100, 100, -100, "0.01", "999999999999999999.99"],
            population_total=[None, 0, 1, 3, 3, 200, -200],
            inflation_rate=[None, 1, -2.5, 30],
            unemployment_rate=[None, 3, 4.5, 20],
            loaded_at=TIMES,
        ),
        schemas.PROD_METRICS: sample_rows(
            50,
            metric_name=[
                "other",
                *(
                    f"gdp_per_capita_{code}_{year}"
                    for code in COUNTRIES[:3]
                    for year in years
                ),
            ],
            metric_value=[None, 1, 2.5],
            calculated_at=TIMES[:4],
            source_tables=[None, [], [None], ["a"], ["a", "a", None, "b"], [""]],
        ),
        schemas.JOB_RUNS: sample_rows(
            500,
            dag_id=[*JOBS, *["adhoc"] * 6, "j" * 251],
            run_id=[None, "r1", "r2", "r3", "R1", "r" * 250, "r" * 251],
            state=[
                "success",
                "success",
                "failed",
                "failed",
                "running",
                "SUCCESS",
                None,
                "s" * 51,
            ],
            start_time=TIMES,
            end_time=TIMES,
            duration_seconds=[None, 0, 0.01, -0.02, 0.05, 36.35, "99999999.99"],
            recorded_at=TIMES,
        ),
        schemas.TABLE_STATS: sample_rows(
            120,
            schema_name=layers,
            table_name=tables,
            row_count=[None, 0, 7, 7, 10**12],
            table_size_bytes=[None, 5, 8192, 900_000_000, 3 * 10**9],
            recorded_at=[None, *TIME_BOUNDARIES],
        ),
        schemas.QUALITY_CHECKS: sample_rows(
            400,
            check_name=["rows", "Rows", "nulls", ""],
            table_name=["a", "b", ""],
            status=["PASS", "PASS", "WARN", "FAIL", "pass", "WARN "],
            message=[None, "", "two\nlines"],
            checked_at=TIMES,
        ),
        schemas.TABLE_FILES: table_files + table_files[:20],
        schemas.EXPORT_RATES: sample_rows(
            200,
            id=[None, *[7] * 20, *range(600)],
            base_currency=[None, "LONG", *CURRENCIES],
            target_currency=CURRENCIES,
            rate=[None, *RATES],
            effective_date=[None, *dates],
            loaded_at=TIMES,
        ),
        schemas.EXPORT_INDICATORS: sample_rows(
            60,
            id=[None, *range(200)],
            country_code=[None, "LONG", "NEW", "NE2", *COUNTRIES],
            country_name=[*NAMES, "é" * 100, "é" * 101],
            year=[None, *years],
            gdp_usd=[None, 0, "999999999999999999.99"],
        ),
    }
