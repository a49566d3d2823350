"""Tests for the source parsers, using synthetic and often deliberately malformed payloads."""

import json
from decimal import Decimal

from quayside.operators.conform import accepted_rows, rejected_rows
from quayside.queries import AS_OF
from quayside.schemas import LANDED_FILES
from quayside.session import cached
from quayside.sources.csv_files import check_csv_rows
from quayside.sources.indicator_pages import (
    parse_catalog_entries,
    validate_pages,
    parse_indicator_records,
    drop_missing_values,
)
from quayside.sources.loose_files import read_loose_files
from quayside.sources.rate_documents import validate_entries, parse_documents
from quayside.sources.user_files import check_users
from tests.odd_rows import make_page_body, make_rate_body, make_indicator_record
from tests.tables import (
    FETCHED_AT,
    parse_utc,
    files,
    make_df,
    make_pages,
    make_payloads,
    get_physical_plan,
    values,
)


def with_literal(body: str, literal: str) -> str:
    """Replace the "?" placeholder with raw JSON text that ``json.dumps`` would not produce."""
    return body.replace('"?"', literal)


def test_each_document_validation_rule_reports_expected_errors(spark):
    cases = {
        make_rate_body(): [],
        make_rate_body({"EUR": True}): [],
        make_rate_body(base_code=...): ["missing_base_code"],
        make_rate_body(base_code=""): ["missing_base_code"],
        make_rate_body(base_code=840): ["missing_base_code"],
        make_rate_body(result="Success"): ["non_success"],
        make_rate_body(result=["success"]): ["non_success"],
        make_rate_body().replace('"C9": 9.5', '"C8": 1'): ["too_few_rates"],
        make_rate_body({"EUR": "2.5"}): ["non_numeric_rate"],
        make_rate_body({"EUR": None, "EGP": [1]}): ["non_numeric_rate"],
        with_literal(make_rate_body({"EUR": "?"}), '"text", "EUR": 1'): [],
        with_literal(make_rate_body(result="?"), '"success", "result": null'): [
            "non_success"
        ],
        make_rate_body().replace('"rates"', '"Rates"'): [
            "missing_rates",
            "too_few_rates",
        ],
        "{}": ["missing_base_code", "missing_rates", "non_success", "too_few_rates"],
        f"[{make_rate_body()}]": ["unreadable"],
        make_rate_body() + " trailing": ["unreadable"],
        make_rate_body()[:-1]: ["unreadable"],
        "null": ["unreadable"],
        json.dumps(make_rate_body()): ["unreadable"],
        None: ["unreadable"],
    }
    actual = values(
        parse_documents(make_payloads(spark, *cases)), "payload_id", "errors"
    )
    assert [errors for _, errors in actual] == list(cases.values())


def test_empty_or_non_object_rates_fail_validation(spark):
    cases = {
        literal: ["missing_rates", "rates_not_object"]
        for literal in ("null", "false", "0", "0.0", "0e0", '""', "[]")
    }
    cases |= {
        literal: ["rates_not_object"] for literal in ("true", "1", '"0"', '"{}"', "[1]")
    }
    cases["{}"] = ["missing_rates", "too_few_rates"]
    bodies = [
        f'{{"result": "success", "base_code": "USD", "rates": {literal}}}'
        for literal in cases
    ]
    actual = values(
        parse_documents(make_payloads(spark, *bodies)), "payload_id", "errors"
    )
    assert [errors for _, errors in actual] == list(cases.values())


def test_rates_are_rounded_from_raw_json_literals(spark):
    cases = {
        "0.000000005": Decimal("0.00000001"),
        "-1.5e-8": Decimal("-0.00000002"),
        "4e-9": 0,
        "1e-400": 0,
        "true": 1,
        "false": 0,
        "999999999999.999999994": Decimal("999999999999.99999999"),
        "999999999999.999999995": None,
        "1e400": None,
        "1" + "0" * 60: None,
        "1" * 1_002: None,
        "1.23456789012345678912e11": Decimal("123456789012.34567891"),
        "1.000000004" + "9" * 1_200: 1,
    }
    bodies = [with_literal(make_rate_body({"EUR": "?"}), literal) for literal in cases]
    entries_df = validate_entries(
        parse_documents(make_payloads(spark, *bodies)), AS_OF
    ).where("target_currency = 'EUR'")
    assert [row[1:] for row in values(entries_df, "payload_id", "rate", "reason")] == [
        (rate, "rate_out_of_range" if rate is None else None) for rate in cases.values()
    ]


def test_entries_use_requested_base_currency_and_provider_timestamp(spark):
    bodies = [
        make_rate_body(time_last_update_utc=timestamp)
        for timestamp in ("2026-05-31T00:00:00Z", ..., None, "soon", 20260531)
    ]
    entries_df = validate_entries(
        parse_documents(make_payloads(spark, *bodies)), AS_OF
    ).where("target_currency = 'C0'")
    assert values(
        entries_df, "payload_id", "base_currency", "extraction_timestamp", "reason"
    ) == [
        (1, "EUR", parse_utc("2026-05-31"), None),
        (2, "EUR", FETCHED_AT, None),
        (3, "EUR", None, None),
        (4, "EUR", None, "bad_timestamp"),
        (5, "EUR", None, "bad_timestamp"),
    ]


def test_rejected_entries_report_first_failure_reason_and_raw_value(spark):
    body = make_rate_body({"EUR ": 1e13, "\U0001f33e\U0001f33e\U0001f33e": 1})
    rejected_df = rejected_rows(
        validate_entries(parse_documents(make_payloads(spark, body)), AS_OF), AS_OF
    )
    assert values(rejected_df, "target_currency", "reason", "raw_rate") == [
        ("EUR ", "target_too_long", "10000000000000")
    ]
    long_base_df = validate_entries(
        parse_documents(make_payloads(spark, body, base="EURO")), AS_OF
    )
    assert set(values(long_base_df, "reason")) == {"base_too_long"}


def test_entry_validation_does_not_recompute_raw_rate(spark):
    documents_df = parse_documents(
        make_payloads(spark, with_literal(make_rate_body({"EUR": "?"}), "1e13"))
    ).localCheckpoint()
    rejected_df = rejected_rows(validate_entries(documents_df, AS_OF), AS_OF)
    assert values(rejected_df, "raw_rate", "reason") == [("1e13", "rate_out_of_range")]
    assert "regexp_replace" not in get_physical_plan(rejected_df)


def test_payloads_exceeding_spark_parser_limits_use_same_validation_rules(spark):
    long_key = "k" * 50_001
    bodies = [
        with_literal(
            make_rate_body({"EUR": "?"}, notice="n" * 20_000_001),
            "1.23456789012345678912e11",
        ),
        make_rate_body({long_key: 1}),
        make_rate_body({long_key: 1})[:-1],
        with_literal(make_rate_body(notice="?"), "[" * 5_000 + "]" * 5_000),
    ]
    with cached(
        validate_entries(parse_documents(make_payloads(spark, *bodies)), AS_OF)
    ) as validated_df:
        max_rates = values(
            accepted_rows(validated_df).groupBy("payload_id").max("rate")
        )
        assert max_rates == [(1, Decimal("123456789012.34567891")), (2, 9.5)]
        assert values(
            rejected_rows(validated_df, AS_OF),
            "payload_id",
            "target_currency",
            "reason",
            "errors",
        ) == [
            (2, long_key, "target_too_long", []),
            (3, None, "invalid_document", ["unreadable"]),
            (4, None, "invalid_document", ["too_large"]),
        ]
    assert values(
        parse_indicator_records(
            make_pages(spark, make_page_body([make_indicator_record(**{long_key: 1})]))
        ),
        "value",
    ) == ["1.5"]
    users_df = check_users(
        files(spark, "users", json.dumps([{"id": 7, long_key: 1}])), AS_OF
    )
    assert values(accepted_rows(users_df), "user_id") == [7]


def test_indicator_values_are_rounded_from_raw_json_literals(spark):
    body = with_literal(
        make_page_body([make_indicator_record(value="?", date="1e3")]),
        "2.73609350000001234e13",
    )
    assert values(validate_pages(make_pages(spark, body), AS_OF), "value", "year") == [
        (Decimal("27360935000000.1234"), None)
    ]


def test_entire_page_is_quarantined_without_valid_records_array(spark):
    valid_body = make_page_body([make_indicator_record()])
    bodies = [
        None,
        "[]",
        "[{}]",
        make_page_body(None),
        make_page_body({}),
        make_page_body("[{}]"),
        valid_body[:-1],
        valid_body + "]",
    ]
    assert parse_indicator_records(make_pages(spark, *bodies)).isEmpty()
    validated_df = drop_missing_values(
        validate_pages(make_pages(spark, *bodies, make_page_body([])), AS_OF)
    )
    assert values(validated_df, "reason") == ["unreadable_page"] * len(bodies)


def test_missing_fields_default_to_empty_string_and_nulls_are_preserved(spark):
    records = [
        make_indicator_record(countryiso3code=..., country=..., indicator={}),
        make_indicator_record(
            countryiso3code=None, country={"value": None}, indicator={"value": None}
        ),
        None,
        "text",
        [1],
    ]
    parsed_df = parse_indicator_records(make_pages(spark, make_page_body(records)))
    assert values(
        parsed_df, "record_no", "country_code", "country_name", "indicator_name"
    ) == [
        (0, "", "", ""),
        (1, None, None, None),
        (2, "", "", ""),
        (3, "", "", ""),
        (4, "", "", ""),
    ]


def test_year_is_parsed_only_from_ascii_digits(spark):
    cases = [
        ("2023", 2023),
        ("0007", 7),
        (2023, 2023),
        (2023.0, None),
        (-1, None),
        (True, None),
    ]
    cases += [
        (text, None) for text in ("2023Q3", "", " 2023", "2023\n", "20234", "٢٠٢٣")
    ]
    parsed_df = parse_indicator_records(
        make_pages(
            spark,
            make_page_body([make_indicator_record(date=date) for date, _ in cases]),
        )
    )
    assert [year for _, year in values(parsed_df, "record_no", "year")] == [
        year for _, year in cases
    ]


def test_values_are_staged_dropped_or_quarantined(spark):
    input_values = [
        0,
        "-1.00005",
        "1e3",
        None,
        ...,
        "n/a",
        True,
        "",
        "NaN",
        [1],
        1e16,
        "1e-999999999",
    ]
    validated_df = drop_missing_values(
        validate_pages(
            make_pages(
                spark,
                make_page_body(
                    [make_indicator_record(value=value) for value in input_values]
                ),
            ),
            AS_OF,
        )
    )
    assert values(accepted_rows(validated_df), "record_no", "value") == [
        (0, 0),
        (1, Decimal("-1.0001")),
        (2, 1000),
        (11, 0),
    ]
    assert values(rejected_rows(validated_df, AS_OF), "record_no") == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    (raw,) = values(validated_df.where("reason = 'value_out_of_range'"), "raw")
    assert json.loads(raw) == make_indicator_record(value=1e16)


def test_parses_country_codes_from_catalog(spark):
    body = make_page_body([{"id": "EGY-OLD"}, {"id": "e "}, {"id": 1234}, {}, None])
    assert values(
        parse_catalog_entries(make_pages(spark, body, endpoint="country")),
        "country_code",
    ) == ["", "", "", "EGY", "e "]


def test_users_without_integer_id_are_rejected(spark):
    body = '[{"id": 1}, {"id": -9223372036854775808}, {"id": 9223372036854775808}, {"id": 2.0}, {"id": 1e1}'
    body += ', {"id": "3"}, {"id": true}, {}, null, 4, "{\\"id\\": 5}", [{"id": 6}]]'
    validated_df = check_users(files(spark, "users", body), AS_OF)
    assert values(accepted_rows(validated_df), "user_id") == [-(2**63), 1]
    assert values(rejected_rows(validated_df, AS_OF), "record_no") == list(range(2, 12))


def test_non_string_user_fields_are_serialized_as_json(spark):
    users = [
        {
            "id": 1,
            "username": "",
            "email": {"z": 1, "a": [True]},
            "phone": 555.0,
            "company": {"name": 12},
        },
        {
            "id": 2,
            "username": False,
            "email": None,
            "phone": 5550100,
            "company": "Mill",
        },
        {
            "id": 3,
            "username": 10**20,
            "email": 5551234567.0,
            "phone": 5551234567.5,
            "company": {"name": [1]},
        },
    ]
    validated_df = check_users(
        files(spark, "users", json.dumps(users, indent=2)), AS_OF
    )
    assert values(
        validated_df, "user_id", "username", "email", "phone", "company_name"
    ) == [
        (1, "", '{"z":1,"a":[true]}', "555.0", "12"),
        (2, "false", None, "5550100", None),
        (3, str(10**20), "5551234567.0", "5551234567.5", "[1]"),
    ]
    assert [
        json.loads(raw) for _, raw in values(validated_df, "user_id", "raw_response")
    ] == users


def test_numeric_literals_in_user_records_are_preserved(spark):
    long_decimal = "0.12345678901234567890123"
    user_json = f'{{"company":{{"name":-0}},"email":1.50,"id":1,"phone":1e2,"username":{{"a":[{long_decimal},"1e2"]}},"z":1e400}}'
    validated_df = check_users(files(spark, "users", f"[{user_json}]"), AS_OF)
    assert values(
        validated_df, "username", "email", "phone", "company_name", "raw_response"
    ) == [(f'{{"a":[{long_decimal},"1e2"]}}', "1.50", "1e2", "-0", user_json)]


def test_entire_user_file_is_quarantined_when_unreadable(spark):
    validated_df = check_users(
        files(spark, "users", None, '[{"id": 1}', '{"id": 1}', "[]"), AS_OF
    )
    assert values(validated_df, "file_id", "reason", "raw") == [
        (1, "unreadable_file", None),
        (2, "unreadable_file", '[{"id": 1}'),
        (3, "unreadable_file", '{"id": 1}'),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    bodies = [
        'z,a\n1," x\\ ""é""\n"\nshort\n\n,\n',
        "only\r\n\t\r\n",
        "a,a\n1,2",
        "a,b",
        "",
        None,
    ]
    validated_df = check_csv_rows(files(spark, "csv", *bodies), AS_OF)
    assert values(
        validated_df, "file_id", "row_number", "row_data", "reason", "raw"
    ) == [
        (1, 1, '{"z":"1","a":" x\\\\ \\"é\\"\\n"}', None, None),
        (1, 2, None, "ragged_record", "short"),
        (1, 3, '{"z":"","a":""}', None, None),
        (2, 1, '{"only":"\\t"}', None, None),
        (3, 1, None, "repeated_header_name", "1,2"),
    ]


def test_loose_files_are_read_with_landed_files_schema(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("a\n1\n")
    (tmp_path / "people.json").write_text("[]")
    (tmp_path / "notes.txt").write_text("ignored")
    files_df = read_loose_files(spark, str(tmp_path), source="mail")
    assert files_df.dtypes == make_df(spark, LANDED_FILES, []).dtypes
    assert values(files_df, "filename", "kind", "body") == [
        ("ledger.csv", "csv", "a\n1\n"),
        ("people.json", "users", "[]"),
    ]
