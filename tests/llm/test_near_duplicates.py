import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import near_duplicates
from quayside.llm.arrays import Ragged, mix64
from quayside.llm.bag_minhash import minhash_signatures
from quayside.llm.components import component_roots
from quayside.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from quayside.llm.tables import TempTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
)


def brute_force_classes(texts):
    words = [re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower()) for text in texts]
    bags = [
        Counter(zip(*(doc_words[shift:] for shift in range(5)))) for doc_words in words
    ]
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection = (bags[a] & bags[b]).total()
        if (
            words[a] == words[b]
            or 0
            < 4 * (bags[a].total() + bags[b].total() - intersection)
            <= 5 * intersection
        ):
            low, high = sorted([classes[a], classes[b]])
            classes = [low if root == high else root for root in classes]
    return list(enumerate(classes))


@pytest.mark.parametrize(
    "first, second",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([3], [5]),
        ([1, 7, 100], [6, 2, 130]),
        ([10**9, 5], [6 * 10**8, 5]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    n_trials, n_hashes = 400, 64
    weights = np.tile([first, second], (n_trials, 1))
    element_ids = np.repeat(
        np.arange(n_trials * len(first), dtype=np.uint64).reshape(n_trials, -1),
        2,
        axis=0,
    )
    signatures = minhash_signatures(
        Ragged.of_sizes(mix64(element_ids[weights > 0]), (weights > 0).sum(axis=1)),
        weights[weights > 0],
        n_hashes,
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    expected_std = (jaccard * (1 - jaccard) / n_hashes) ** 0.5
    assert estimates.mean() == pytest.approx(
        jaccard, abs=4 * expected_std / n_trials**0.5
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)


@pytest.mark.parametrize("links_per_batch", [7, 1_000])
def test_connected_components_of_path_and_star_graphs(
    spark, rng, settings_for_test, links_per_batch
):
    settings_for_test({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    path_nodes = rng.sample(range(60), 60)
    edges = [sorted(edge) for edge in zip(path_nodes, path_nodes[1:])] + [
        (node, 500) for node in range(100, 200)
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges * 2, 2 * len(edges)), "low long, high long"
    )
    with TempTables(spark, "test") as temp_tables:
        roots = sorted(
            component_roots(edges_df, temp_tables, links_per_batch).collect()
        )
    assert roots == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]


@pytest.mark.parametrize("crowded_above", [1, 8, 1_000])
def test_classes_match_brute_force_for_any_bucket_size_threshold(
    spark, rng, crowded_above
):
    base = random_text(rng, 120)
    passage = random_text(rng, 70)
    line = random_text(rng, 12)
    words = random_text(rng, 54).split()
    texts = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, rng.randint(1, 3)) for text in texts[:40]]
    texts += [f"{passage} {random_text(rng, rng.randint(4, 40))}" for _ in range(60)]
    texts += [
        apply_random_edits(rng, text, n_edits)
        for text in (random_text(rng, 90) for _ in range(20))
        for n_edits in (0, 2, 4)
    ]
    texts += [f"{line} " * n_repeats for n_repeats in (3, 10, 11, 40)] + [
        " ".join(words),
        " ".join(words[:44]).upper(),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    classes = duplicate_classes(
        make_documents(spark, texts), crowded_above=crowded_above
    )
    assert sorted(classes.collect()) == brute_force_classes(texts)


def test_large_groups_avoid_all_pairs_comparison(spark, rng, monkeypatch):
    base = random_text(rng, 200)
    passage = random_text(rng, 100)
    original_verified = near_duplicates._verified
    pair_counts = []
    texts = [base] * 500 + [apply_random_edits(rng, base, 2) for _ in range(500)]
    texts += [f"{passage} {random_text(rng, 30)}" for _ in range(500)]

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    class_sizes = Counter(
        row.class_id
        for row in duplicate_classes(make_documents(spark, texts)).collect()
    )
    assert class_sizes[0] == 1_000 and len(class_sizes) == 501
    assert sum(pair_counts) < len(texts)


def test_keeps_one_row_per_class_with_duplicate_and_null_ids(spark, rng):
    first, second, third = (random_text(rng, 40) for _ in range(3))
    docs = make_documents(
        spark,
        [first, first, second, second, third, third, first, first],
        [1, 5, 5, 3, 9, 9, None, None],
    )
    classes = duplicate_classes(docs)
    assert Counter(map(tuple, classes.collect())) == {
        (1, 1): 1,
        (3, 1): 1,
        (5, 1): 2,
        (9, 9): 2,
        (None, None): 2,
    }
    reordered = docs.select("text", docs.colRegex("`(?!text$).*`"))
    deduplicated = drop_near_duplicates(reordered, classes)
    assert deduplicated.columns == reordered.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == {
        (1, first): 1,
        (9, third): 1,
        (None, first): 2,
    }


def test_empty_table(spark):
    docs = make_documents(spark, [])
    assert drop_near_duplicates(docs, duplicate_classes(docs)).collect() == []
