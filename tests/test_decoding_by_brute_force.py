"""Fuzz tests comparing Spark and plain Python parsing of synthetic, often deliberately malformed JSON bodies."""

import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest

from quayside.operators.conform import accepted_rows
from quayside.queries import AS_OF
from quayside.sources.indicator_pages import (
    validate_pages,
    drop_unreadable_pages,
    drop_missing_values,
)
from quayside.sources.rate_documents import validate_entries, parse_documents
from quayside.sources.user_files import check_users
from tests.tables import files, make_pages, make_payloads, values

N_BODIES = 1500
random = Random()


@pytest.fixture(autouse=True)
def seeded():
    random.seed(11)


def random_json_number() -> str:
    integer = str(random.randrange(10 ** random.choice([1, 3, 12, 13, 16, 17])))
    fraction = "".join(random.choices("0459", k=random.choice([4, 5, 8, 9, 20, 50])))
    scientific = f"{random.randrange(10)}.{fraction}{random.choice('eE')}{random.randrange(-12, 18)}"
    return random.choice(["", "-"]) + random.choice(
        [integer, f"{integer}.{fraction}", scientific]
    )


def random_json_value() -> str:
    strings = [
        '""',
        '"x"',
        '"é\\n\\"\\u00e9"',
        '"\\ud83c\\udf3e"',
        '"2023"',
        f'"{random_json_number()}"',
    ]
    return random.choice(
        [
            *strings,
            random_json_number(),
            "null",
            "true",
            "false",
            "[]",
            "{}",
            "[1]",
            "7",
        ]
    )


def maybe_randomise(value: str, keep_probability: float = 0.9) -> str:
    return value if random.random() < keep_probability else random_json_value()


def random_json_object(members: list[tuple[str, str]]) -> str:
    """Build a JSON object with shuffled keys, occasionally dropping or duplicating a key."""
    members = [member for member in members if random.random() < 0.97]
    members += [
        (key, random_json_value()) for key, _ in members if random.random() < 0.03
    ]
    random.shuffle(members)
    return (
        "{"
        + random.choice([",", " ,\n"]).join(
            f'"{key}":{value}' for key, value in members
        )
        + "}"
    )


def maybe_corrupt(body: str) -> str:
    return random.choice(
        [
            body[: random.randrange(len(body))],
            body + random.choice(",]}x \n"),
            *[body] * 18,
        ]
    )


def try_parse_json(body: str) -> object:
    try:
        return json.loads(body, parse_float=Decimal)
    except ValueError:
        return None


def round_to_decimal(value: object, scale: int) -> Decimal | None:
    result = Decimal(value).quantize(
        Decimal(10) ** -scale, context=Context(99, ROUND_HALF_UP)
    )
    return result if abs(result) < 10 ** (20 - scale) else None


def test_rate_document_parsing_matches_python(spark):
    def random_document() -> str:
        codes = [*map(str, range(random.choice([7, 8, 45]))), "", "é.$", "LONG"]
        rates = random_json_object(
            [(code, maybe_randomise(random_json_number(), 0.98)) for code in codes]
        )
        return random_json_object(
            [
                ("result", maybe_randomise('"success"')),
                ("base_code", maybe_randomise('"USD"')),
                ("rates", maybe_randomise(rates)),
            ]
        )

    bodies = [
        maybe_corrupt(maybe_randomise(random_document())) for _ in range(N_BODIES)
    ]
    valid_ids, expected_entries = [], []
    for payload_id, body in enumerate(bodies, 1):
        match try_parse_json(body):
            case {
                "result": "success",
                "base_code": str(base),
                "rates": dict(rates),
            } if (
                base and len(rates) >= 10
            ):
                if all(isinstance(rate, int | Decimal) for rate in rates.values()):
                    valid_ids.append(payload_id)
                    expected_entries += [
                        (payload_id, code, round_to_decimal(rate, 8))
                        for code, rate in rates.items()
                        if len(code) <= 3
                    ]

    documents_df = parse_documents(make_payloads(spark, *bodies))
    assert values(accepted_rows(documents_df), "payload_id") == valid_ids != []
    entries = values(
        accepted_rows(validate_entries(documents_df, AS_OF)),
        "payload_id",
        "target_currency",
        "rate",
    )
    assert entries == sorted(
        entry for entry in expected_entries if entry[2] is not None
    )


def test_indicator_page_parsing_matches_python(spark):
    def random_record() -> str:
        value = maybe_randomise(random_json_number(), 0.6)
        return random_json_object(
            [
                ("countryiso3code", '"EGY"'),
                ("date", maybe_randomise('"2023"', 0.6)),
                ("value", value),
            ]
        )

    def random_page() -> str:
        records = ",".join(
            maybe_randomise(random_record()) for _ in range(random.randrange(5))
        )
        return f"[{random_json_value()},{maybe_randomise(f'[{records}]')}{random.choice(['', ',0'])}]"

    bodies = [maybe_corrupt(maybe_randomise(random_page())) for _ in range(N_BODIES)]
    expected = []
    for page_id, body in enumerate(bodies, 1):
        match try_parse_json(body):
            case [_, list(records), *_]:
                for record_no, fields in enumerate(records):
                    if (
                        isinstance(fields, dict)
                        and (value := fields.get("value")) is not None
                    ):
                        date = fields.get("date")
                        is_year = type(date) in (str, int) and re.fullmatch(
                            r"\d{1,4}", str(date)
                        )
                        parsed_value = (
                            round_to_decimal(value, 4)
                            if re.match(r"-?\d", str(value))
                            else None
                        )
                        expected.append(
                            (
                                page_id,
                                record_no,
                                int(date) if is_year else None,
                                parsed_value,
                            )
                        )

    validated_df = drop_missing_values(
        drop_unreadable_pages(validate_pages(make_pages(spark, *bodies), AS_OF))
    )
    assert (
        values(validated_df, "page_id", "record_no", "year", "value") == expected != []
    )


def test_user_file_parsing_matches_python(spark):
    def random_user() -> str:
        return random_json_object(
            [
                ("id", maybe_randomise(random_json_number())),
                ("username", random_json_value()),
                ("company", random_json_value()),
            ]
        )

    bodies = [
        maybe_corrupt(
            maybe_randomise(
                f"[{maybe_randomise(random_user())},{maybe_randomise(random_user())}]"
            )
        )
        for _ in range(N_BODIES)
    ]
    expected = {}
    for file_id, body in enumerate(bodies, 1):
        if isinstance(try_parse_json(body), list):
            users = enumerate(json.loads(body))
            expected |= {
                (file_id, n): u
                for n, u in users
                if isinstance(u, dict) and type(u.get("id")) is int
            }

    staged_rows = accepted_rows(
        check_users(files(spark, "users", *bodies), AS_OF)
    ).collect()
    assert (
        {
            (row.file_id, row.record_no): json.loads(row.raw_response)
            for row in staged_rows
        }
        == expected
        != {}
    )
    for row in staged_rows:
        source_user = expected[row.file_id, row.record_no]
        name = source_user.get("username")
        assert row.user_id == source_user["id"]
        assert name == (
            row.username if isinstance(name, str | None) else json.loads(row.username)
        )
