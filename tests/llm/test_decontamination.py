import re
import string

import pytest

from quayside.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def make_benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string").coalesce(2)
    )


def shingle_set(text):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    )
    return set(zip(*(words[shift:] for shift in range(5))))


@pytest.mark.parametrize(
    "threshold, filter_words", [(0.8, 2**12), (0.5, 2**12), (0.8, 1)]
)
def test_contamination_matches_brute_force_even_with_saturated_filter(
    spark, rng, threshold, filter_words
):
    items = [
        random_text(rng, size) for size in (4, 5, 6, 9, 14, 20, 33, 54, 104, 400)
    ] + EDGE_CASE_TEXTS
    variants = [
        apply_random_edits(rng, item, n_edits)
        for item in items[:10]
        for n_edits in range(0, len(item) // 25 + 2)
    ]
    texts = [
        f"{random_text(rng, rng.choice([0, 50, 3_000]))} {variant} {random_text(rng, 20)}"
        for variant in variants
    ] + EDGE_CASE_TEXTS
    texts.append(f"{items[8][300:]} {random_text(rng, 5_000)} {items[8][:340]}")

    item_shingles = [
        (item_id, shingles)
        for item_id, item in enumerate(items)
        if (shingles := shingle_set(item))
    ]
    containment = {
        (doc_id, item_id): len(shingles & doc_shingles) / len(shingles)
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, shingles in item_shingles
    }
    matches = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, enumerate(items)),
        threshold,
        5,
        filter_words,
    )
    assert {row[:2]: row.containment for row in matches.collect()} == {
        k: v for k, v in containment.items() if v >= threshold
    }
    assert any(threshold - 0.1 < score < threshold for score in containment.values())
    assert any(threshold <= score < threshold + 0.1 for score in containment.values())


def test_report_and_filter_handle_duplicate_and_null_ids_case_and_punctuation(
    spark, rng
):
    item = random_text(rng, 12)
    clean = random_text(rng, 40)
    contaminated = f'{clean} "{item.upper().replace(" ", ", ")}?"'
    docs = make_documents(
        spark,
        [contaminated, contaminated, clean, clean, None, contaminated],
        ids=[1, 1, 2, 2, 3, None],
    )
    matches = find_contamination(
        docs, make_benchmark(spark, [(7, item), (7, item), (None, item), (8, None)])
    )
    report = contamination_report(docs, matches).orderBy("doc_id").collect()
    assert report == [
        (None, True, 2, 1.0),
        *[(1, True, 2, 1.0)] * 2,
        *[(2, False, 0, 0.0)] * 2,
        (3, False, 0, 0.0),
    ]
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [2, 2, 3]


@pytest.mark.parametrize("texts, items", [([], ["a b c d e"]), (["a b c d e"], [])])
def test_empty_tables(spark, texts, items):
    assert (
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, enumerate(items))
        ).collect()
        == []
    )
