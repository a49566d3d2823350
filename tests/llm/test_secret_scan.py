import re

from pyspark.sql.functions import lit

from quayside.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

# All credentials in this module are fake.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_PREFIXED_TOKEN = "ghp_" + "MadeUpForTheTest0123456789"
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "ApiKey",
        "ſecret",
        "toKen",
        "token=",
        "AKIA",
    ),
    *(
        ":",
        "=",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
        "abc",
        "x-1/+_.",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
    ),
]

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def find_base_spans(text):
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, min_length) in enumerate(BASE_RULES, start=1)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )


def make_documents_with_source(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def test_base_spans_match_reference_regex_scan(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: hidden-by-a-short-match",
        f"😀 {FAKE_ACCESS_KEY} " * 3_000,
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)
    ]
    docs = make_documents(spark, texts).withColumn("source", lit("one"))
    for row in secret_spans(docs, find_secrets(docs)).collect():
        assert [span for span in row.spans if span.kind != "live"] == find_base_spans(
            texts[row.doc_id]
        ), texts[row.doc_id]


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [(f"owner {i}", "token=copied-from-a-manual") for i in range(3)]
    rows += [("alone", f"{FAKE_ACCESS_KEY} and again {FAKE_ACCESS_KEY}")] * 50
    rows += [(f"owner {i % 2}", "secret: in-twenty-forks") for i in range(20)]
    rows += [
        (None, "secret: held-by-two"),
        (None, "secret: held-by-two"),
        ("other", "secret: held-by-two"),
    ]
    rows += [("alone", "password = your_password"), ("alone", "password = 11111111")]
    findings = find_secrets(
        make_documents_with_source(spark, [(i, *row) for i, row in enumerate(rows)])
    ).collect()
    assert {
        (rows[r.doc_id][1][r.start : r.end], r.n_repositories, r.n_owners, r.verdict)
        for r in findings
    } == {
        ("copied-from-a-manual", 3, 3, "example"),
        (FAKE_ACCESS_KEY, 50, 1, "live"),
        ("in-twenty-forks", 20, 2, "example"),
        ("held-by-two", 3, 2, "live"),
        ("your_password", 1, 1, "placeholder"),
        ("11111111", 1, 1, "placeholder"),
    }


def test_redacts_only_live_credentials(spark):
    cases = {
        f"😀 token='x{FAKE_HEX_SECRET}y' then {FAKE_ACCESS_KEY}": "😀 token='#' then #",
        f"{FAKE_PREFIXED_TOKEN} and Bearer {FAKE_PREFIXED_TOKEN[4:]}!": "# and Bearer #!",
        "db://me:made-up-word@host/": "db://me:#@host/",
        f"-----BEGIN PRIVATE KEY-----\n{'TWFkZVVw' * 9}\n-----END": "-----BEGIN PRIVATE KEY-----#-----END",
        "password=changeme": "password=changeme",
        "": "",
        None: None,
    }
    rows = [(i, "one", text) for i, text in enumerate(cases)]
    rows += [rows[0], (0, "one", "same id, clean text"), (None, None, FAKE_ACCESS_KEY)]
    rows += [(20 + i, f"owner {i}", "token=copied-from-a-manual") for i in range(3)]
    docs = make_documents_with_source(spark, rows)
    findings = find_secrets(docs)
    redacted = redact_secrets(docs, findings, mask="#")
    assert redacted.columns == docs.columns
    expected = [
        (doc_id, (cases | {FAKE_ACCESS_KEY: "#"}).get(text, text))
        for doc_id, _, text in rows
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in redacted.collect()), key=str
    ) == sorted(expected, key=str)
    spans = secret_spans(docs, findings).collect()
    assert len(spans) == len(rows)
    assert [span.kind for row in spans if row.doc_id == 1 for span in row.spans] == [
        "live",
        "live",
    ]


def test_redaction_preserves_text_between_credentials_in_long_document(spark):
    segments = [f"\ufeff😀 line {i} é\x00 " for i in range(50_000)]
    docs = make_documents_with_source(
        spark, [(1, "one", FAKE_ACCESS_KEY.join(segments))]
    )
    assert (
        redact_secrets(docs, find_secrets(docs), mask="#").first().text.split("#")
        == segments
    )


def test_empty_table(spark):
    docs = make_documents_with_source(spark, [])
    findings = find_secrets(docs)
    assert (
        secret_spans(docs, findings).collect()
        == redact_secrets(docs, findings).collect()
        == []
    )
