"""Test the corpus queries on sample data against SQL, Python reference implementations and held-out labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quayside.llm import queries, statements
from tests.comparison import assert_matches_sql
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_packing import best_fit_decreasing, count_sequences
from tests.llm.test_secret_scan import FAKE_ACCESS_KEY, FAKE_HEX_SECRET, find_base_spans


@pytest.fixture(scope="module")
def small(sample_data):
    return sample_data / "sf0.01"


def column(data_dir, table, name):
    return {
        row["doc_id"]: row[name]
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.nearest_vectors, statements.NEAREST_VECTORS),
    ],
    ids=["contamination", "neighbours"],
)
def test_query_matches_reference_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, str(small)), small, sql)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, sample_data, query, label
):
    labels, rows = (
        column(sample_data / "sf0.1", "labels", label),
        query(spark, str(sample_data / "sf0.1")).collect(),
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    if label == "toxic":
        # Exclude low-quality documents labelled toxic, because some of them contain no toxic words.
        quality = column(sample_data / "sf0.1", "labels", "quality")
        labels = {
            doc_id: toxic
            for doc_id, toxic in labels.items()
            if quality[doc_id] or not toxic
        }
    for true_class in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == true_class
        ]
        assert np.mean([row.predicted == true_class for row in class_rows]) > 0.95


def test_training_labels_exclude_held_out_documents(spark, small):
    train_ids = {
        row.doc_id
        for row in queries.training_labels(spark, str(small), "toxic").collect()
    }
    assert train_ids == {
        doc_id
        for doc_id in column(small, "labels", "toxic")
        if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_packed_pieces_cover_every_token(spark, small):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = column(small, "documents", "text")
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, str(small)).collect()
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    assert count_sequences(rows, 2048) <= 1.005 * best_fit_decreasing(
        [row.length for row in rows], 2048
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, small):
    held_out = (
        queries.language_model_scores(spark, str(small)).where("held_out").collect()
    )
    assert np.mean([row.base_score < row.score < 0 for row in held_out]) > 0.9


def test_near_duplicate_classes_match_brute_force(spark, sample_data):
    texts = column(sample_data / "sf0.001", "documents", "text")
    actual = queries.near_duplicate_classes(
        spark, str(sample_data / "sf0.001")
    ).collect()
    assert sorted(actual) == brute_force_classes(
        [texts[doc_id] for doc_id in range(len(texts))]
    )


def test_secret_summaries_match_base_span_hashes_and_counts(spark, small):
    texts = column(small, "documents", "text")
    rows = queries.secret_summaries(spark, str(small)).collect()
    assert len(rows) == len(texts) and any(row.n_live for row in rows)
    for row in rows:
        spans = find_base_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        counts = Counter(span[3] for span in spans)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert set(expected) <= set(row.spans.split(","))


def test_assign_span_covers_name_and_value_and_live_span_covers_value_only(
    spark, tmp_path
):
    # These credentials are fake.
    cases = [
        ("password=made-up-1", (1, 0, 0), "assign:0:18,live:9:18"),
        (
            f'😀 "Api_Key" : "{FAKE_HEX_SECRET}"',
            (1, 0, 1),
            "assign:3:47,hex:15:47,live:15:47",
        ),
        (
            f"token=short secret={FAKE_ACCESS_KEY}",
            (1, 1, 0),
            "assign:12:39,access:19:39,live:19:39",
        ),
        (
            f"{FAKE_ACCESS_KEY}TOKEN=changeme",
            (1, 1, 0),
            "access:0:25,live:0:25,assign:20:34",
        ),
        ("password = 12345", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    rows = [(doc_id, text, "one") for doc_id, (text, _, _) in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    summaries = sorted(queries.secret_summaries(spark, str(tmp_path)).collect())
    for row, (_, counts, spans) in zip(summaries, cases, strict=True):
        base_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("live")
        )
        assert row[1:6] == (
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            spans,
        )


def test_url_verdicts_block_abusive_hosts_when_no_rule_matches(spark, small):
    rows = queries.url_verdicts(spark, str(small)).where("rule is null").collect()
    assert {("-" in row.host, row.verdict) for row in rows} == {
        (True, "block"),
        (False, "allow"),
    }


def test_shard_assignments_are_balanced_with_correct_sizes_and_checksums(spark, small):
    texts = column(small, "documents", "text")
    rows = queries.shard_assignments(spark, str(small)).collect()
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 16,
            zlib.crc32(text),
            "rows",
            None,
        )
