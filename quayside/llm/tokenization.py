"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.arrays import Ragged, chunk_batches, concat_ranges
from quayside.llm.words import byte_mask, utf8_bytes

_CHUNK_BYTES = 4 * 2**20
# Leading bytes of UTF-8 characters that can't be whitespace: printable ASCII, and U+00C0 to U+07FF.
_WORD_START_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE0)])
# A space followed by a short word from those ranges. Such words can be concatenated and encoded in one call.
_PLAIN_WORD = r"^ [!-~\x{C0}-\x{7FF}][\t\n\r -~\x{C0}-\x{7FF}]*$"
_MAX_PLAIN_WORD_LENGTH = 200
# Pre-tokenization regex that a byte-level BPE tokenizer applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only documents over the limit are split, and the first piece holds
    the remainder. ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian uint32
    values. A null or empty text yields one piece containing only ``eos_id``. Rows are split independently, even if
    they share an id. ``tokenizer_file`` is the path of a ``tokenizers`` JSON file on the driver.
    """
    spec_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_str(spec_json), _merge_ranks(spec_json))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            tokens = _encode(chunk["text"], *tokenizer_bc.value)
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype("<u4")
            sizes = tokens.sizes + 1
            piece_counts = -(-sizes // max_length)
            rows = np.repeat(np.arange(len(sizes)), piece_counts)
            pieces = concat_ranges(0, piece_counts)
            stops = sizes[rows] - (piece_counts[rows] - 1 - pieces) * max_length
            starts = np.maximum(stops - max_length, 0)
            columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
                "start": starts,
                "length": stops - starts,
                "ids": _byte_strings(
                    Ragged.of_sizes(ids.view(np.uint8), 4 * (stops - starts)),
                    pa.binary(),
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(docs["doc_id"].cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _encode(
    texts: pa.Array,
    tokenizer: Tokenizer,
    ranks: tuple[tiktoken.Encoding, np.ndarray] | None,
) -> Ragged:
    """Encode texts as token ids.

    Byte-level BPE always splits at the space before a word, so each distinct word only needs to be encoded once.
    """
    if ranks is None:
        return _encode_each(texts.fill_null(""), tokenizer)
    text_bytes = utf8_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[:-2] = (text_bytes.values[:-1] == ord(" ")) & byte_mask(
        text_bytes.values[1:], _WORD_START_BYTES
    )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = _byte_strings(
        Ragged(text_bytes.values, boundaries), pa.string()
    ).dictionary_encode()
    tokens = _encode_words(words.dictionary, tokenizer, *ranks).take(
        words.indices.to_numpy()
    )
    return Ragged(
        tokens.values, tokens.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
    )


def _encode_words(
    words: pa.Array,
    tokenizer: Tokenizer,
    encoder: tiktoken.Encoding,
    token_lens: np.ndarray,
) -> Ragged:
    """Encode plain words in one tiktoken call, which is several times faster. Others fall back to ``tokenizer``."""
    word_lens = pc.binary_length(words).to_numpy()
    is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & (
        word_lens <= _MAX_PLAIN_WORD_LENGTH
    )
    for added_token in tokenizer.get_added_tokens_decoder().values():
        is_plain &= ~np.asarray(pc.match_substring(words, added_token.content))

    plain_bytes = utf8_bytes(words.filter(is_plain))
    ids = encoder.encode_to_numpy(plain_bytes.values.tobytes().decode())
    token_counts = np.diff(
        np.searchsorted(np.cumsum(token_lens[ids]), plain_bytes.offsets, side="right")
    )
    fallback = _encode_each(words.filter(~is_plain), tokenizer)
    combined = Ragged.of_sizes(
        np.concatenate([ids, fallback.values]),
        np.concatenate([token_counts, fallback.sizes]),
    )
    return combined.take(
        np.where(
            is_plain, np.cumsum(is_plain), len(token_counts) + np.cumsum(~is_plain)
        )
        - 1
    )


def _encode_each(texts: pa.Array, tokenizer: Tokenizer) -> Ragged:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]
    return Ragged.of_sizes(
        np.fromiter(chain.from_iterable(encoded), np.uint32),
        np.array([len(ids) for ids in encoded]),
    )


def _merge_ranks(spec_json: str) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """Return a tiktoken encoding and each token's byte length, or None if the tokenizer isn't plain byte-level BPE."""
    spec = json.loads(spec_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        *(spec[name] for name in ("normalizer", "truncation", "padding")),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in spec["added_tokens"]
        ),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None

    # Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    code_point_to_byte = {256 + index: byte for index, byte in enumerate(non_printable)}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }
    token_lens = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lens[list(ranks.values())] = [len(token) for token in ranks]
    return (
        tiktoken.Encoding(
            "merges",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        token_lens,
    )


def _byte_strings(strings: Ragged, data_type: pa.DataType) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(strings.offsets.astype(np.int32)),
        pa.py_buffer(strings.values),
    ]
    return pa.Array.from_buffers(data_type, len(strings.offsets) - 1, buffers)
