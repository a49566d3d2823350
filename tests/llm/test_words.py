import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import chunk_batches, value_counts_per_row
from quayside.llm.words import shingles, word_hashes

TEXTS = st.lists(st.none() | st.text("ab\x00é \n", max_size=60), max_size=8)


def split(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def assert_one_to_one(values, hashes):
    assert (
        len(set(zip(values, hashes.tolist(), strict=True)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    hashes = word_hashes(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert hashes.sizes.tolist() == [len(split(text)) for text in texts]
    assert_one_to_one([word for text in texts for word in split(text)], hashes.values)


def test_long_word_hashes_depend_on_chunk_order():
    words = ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a" * 8 + "b" * 8 + "\x00", "a" * 8]
    assert_one_to_one(words, word_hashes(pa.array(words)).values)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    shingle_hashes = shingles(word_hashes(pa.array(texts, pa.string())), width)
    ngrams_per_doc = [
        list(zip(*(split(text)[shift:] for shift in range(width)))) for text in texts
    ]
    assert_one_to_one(
        [ngram for ngrams in ngrams_per_doc for ngram in ngrams], shingle_hashes.values
    )
    distinct, counts = value_counts_per_row(shingle_hashes)
    assert distinct.sizes.tolist() == [len(set(ngrams)) for ngrams in ngrams_per_doc]
    assert distinct.sums(counts).tolist() == [len(ngrams) for ngrams in ngrams_per_doc]


def test_chunk_batches_preserves_rows_and_order():
    texts = ["x" * 5_000, None, *(["short"] * 100), "y" * 900]
    chunks = list(chunk_batches([pa.record_batch({"text": texts})], size=1_000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert np.max([chunk.num_rows for chunk in chunks]) < 10
