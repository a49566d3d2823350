"""Vectorised tokenisation of texts into 64-bit word and shingle hashes. A null text has no words."""

import string

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, concat_ranges

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text as a ragged array."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def word_spans(
    text: Ragged, separators: bytes = WHITESPACE
) -> tuple[Ragged, np.ndarray]:
    """Return each text's word start offsets into the flat byte buffer, and the word lengths in bytes."""
    in_word = ~byte_mask(text.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Ragged(starts, np.searchsorted(starts, text.offsets)), ends - starts + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_block(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[pos] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_block(starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets),
    )
    return hashes


def word_hashes(texts: pa.Array, separators: bytes = WHITESPACE) -> Ragged:
    text = utf8_bytes(texts)
    starts, lengths = word_spans(text, separators)
    return Ragged(hash_spans(text.values, starts.values, lengths), starts.offsets)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` words, preserving order and duplicates. Texts with fewer words yield none."""
    sizes = np.maximum(words.sizes - (width - 1), 0)
    padded = np.pad(words.values, (0, width))
    n_words = len(words.values)
    hashes = np.zeros(n_words, np.uint64)
    for shift in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + n_words]
    return Ragged.of_sizes(
        mix64(hashes[concat_ranges(words.offsets[:-1], sizes)]), sizes
    )
