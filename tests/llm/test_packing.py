import bisect
import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.packing import pack, assemble_sequences
from quayside.llm.queries import tokenizer_file
from quayside.llm.tokenization import tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"ab1.'é×😀中\n\t\r\x00\x1c\x85\u00a0\u2003\u3000",
    " ",
    " ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows, capacity):
    """Count packed sequences, asserting that each starts at offset 0, has no gaps or overlaps and fits ``capacity``."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(by_sequence)


def pack_lengths(spark, lengths, capacity):
    pieces = with_clashing_columns(
        spark.createDataFrame(
            [(length,) for length in lengths], "length long"
        ).coalesce(3)
    )
    return pack(pieces, capacity).collect()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_tokenizer_output(spark, rng, name):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 900),
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3_000)),
    ]
    token_ids_by_doc = defaultdict(list)
    for row in sorted(
        tokenize_into_pieces(make_documents(spark, texts), tokenizer_path, 64).collect()
    ):
        assert (
            row.start == len(token_ids_by_doc[row.doc_id])
            and len(row.ids) == 4 * row.length
        )
        assert row.length == 64 if row.piece else 0 < row.length <= 64
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(texts):
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ], repr(text)


@pytest.mark.parametrize("texts", [[None, ""], [" only plain words"], ["other"]])
def test_tokenizes_batches_with_no_words_or_a_single_word_type(spark, texts):
    assert tokenize_into_pieces(
        make_documents(spark, texts), tokenizer_file(), 64
    ).count() == len(texts)


@pytest.mark.parametrize("shortest, longest", [(1, 100), (20, 45), (1, 4), (34, 34)])
def test_packing_efficiency_is_close_to_best_fit_decreasing(
    spark, rng, shortest, longest
):
    lengths = [rng.randint(shortest, longest) for _ in range(1_500)]
    rows = pack_lengths(spark, lengths, 100)
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert count_sequences(rows, 100) <= 1.005 * best_fit_decreasing(lengths, 100) + 1


def test_packing_uses_best_fit_and_prefers_longer_piece_on_conflict(spark):
    rows = pack_lengths(spark, [90, 80, 60, 15, 12], 100)
    sequence_by_length = {row.length: row.sequence_id for row in rows}
    assert (sequence_by_length[15], sequence_by_length[12]) == (
        sequence_by_length[80],
        sequence_by_length[60],
    )


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    rows = pack_lengths(spark, [None, 0, -1, 101, 100, 100], 100)
    assert Counter(
        row.length for row in rows if row.sequence_id is row.offset is None
    ) == Counter([None, 0, -1, 101])
    assert count_sequences([row for row in rows if row.length == 100], 100) == 2
    assert pack_lengths(spark, [], 100) == []


def test_assembled_sequences_contain_each_piece_at_its_offset(spark, rng):
    text = random_text(rng, 30)
    docs = make_documents(
        spark, [text, text, None, random_text(rng, 9)], ids=[1, 1, 2, None]
    )
    packed = pack(tokenize_into_pieces(docs, tokenizer_file(), 32), 32)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    pieces = packed.collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == {
        1: 2,
        2: 1,
        None: 1,
    }
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in pieces
    )
    for row in pieces:
        assert row.offset in sequences[row.sequence_id].boundaries
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
