"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item is contained in a document if the document has at least a given fraction of the item's distinct word
shingles. The MinHash signature of a long document carries little information about a short item in it, so the search
is asymmetric: only items are reduced to sketches of their smallest hashes, and documents are probed for those.

Items are partitioned by size, and each partition's sketch length and required hit count are derived from its maximum
size. This bounds the number of shingles a contained item can be missing, so there are no false negatives.
Candidates are then verified against all of the item's shingles.

Documents are scanned once and their text is never shuffled: two fixed-size Bloom filters keep only the shingles
that may occur in an item. A larger benchmark raises their false positive rate but does not affect the results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    zeroifnull,
)

from quayside.llm.arrays import Ragged, chunk_batches
from quayside.llm.tables import broadcast_if_small, materialize
from quayside.llm.words import WHITESPACE_AND_PUNCTUATION, shingles, word_hashes
from quayside.operators.lookup import lookup

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
# Size of each Bloom filter in 64-bit words (8 MB). The false positive rate is 1% at 5 million entries.
BLOOM_FILTER_WORDS = 2**20

# Sketch hits required for a candidate. Requiring several prevents a single common phrase from producing one.
_MIN_SKETCH_HITS = 3
# Each entry sets three bits in one filter word, selected by the 6-bit fields at these offsets in its hash.
_BIT_FIELDS = (46, 52, 58)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each document-item pair with containment of at least ``threshold``.

    Case, whitespace and ASCII punctuation are ignored. Text that is null or shorter than ``shingle_size`` words has
    no shingles and matches nothing. Rows are searched independently, and rows with the same ID (including null) are
    reported once, with their maximum containment.
    """
    items = materialize(
        _build_item_sketches(benchmark, threshold, shingle_size), "benchmark-sketches"
    )
    bloom_filters = [
        _build_bloom_filter(items, column, filter_words)
        for column in ("sketch", "shingles")
    ]
    candidate_docs = materialize(
        _find_candidate_docs(docs, bloom_filters, shingle_size),
        "contamination-suspects",
    )

    sketches = items.select("item", "hits_needed", explode("sketch").alias("hash"))
    hits = candidate_docs.select("suspect", explode("probes").alias("hash")).join(
        sketches, "hash"
    )
    candidate_pairs = (
        hits.groupBy("suspect", "item", "hits_needed")
        .count()
        .where("count >= hits_needed")
    )

    joined = candidate_pairs.join(candidate_docs, "suspect").join(
        items.select("item", "item_id", "shingles"), "item"
    )
    containment = F.size(array_intersect("shingles", "shared")) / F.size("shingles")
    scores = joined.select("doc_id", "item_id", containment.alias("containment"))
    max_scores = scores.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )
    return max_scores.where(col("containment") >= threshold)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the maximum ``containment`` (0 if unmatched) per row of ``docs``."""
    doc_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return lookup(docs.select("doc_id"), doc_stats, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("containment").alias("containment"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose ID is in ``matches``. Rows with the same ID (including null) are kept or dropped together."""
    contaminated_ids = broadcast_if_small(
        materialize(matches.select("doc_id").distinct(), "contaminated")
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _build_item_sketches(
    benchmark: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Compute each item's sorted distinct ``shingles``, plus a ``sketch`` and ``hits_needed`` by size partition."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "shingles": _shingles(chunk, shingle_size).to_arrow(),
                }
            )

    texts = benchmark.select(col("item_id").cast("long"), "text")
    items = texts.mapInArrow(
        shingle_batches, "item_id long, shingles array<long>"
    ).where("size(shingles) > 0")
    items = items.withColumn("shingles", sort_array(array_distinct("shingles")))

    # Size partition bounds grow by a factor of sqrt(2). The epsilons can only lengthen a sketch.
    size = F.size("shingles")
    max_size = F.pow(2, ceil(2 * log2(size)) / 2) + 1e-6
    max_missing = floor((1 - threshold) * max_size + 1e-6).cast("int")
    sketch = F.slice("shingles", 1, max_missing + _MIN_SKETCH_HITS)
    return items.withColumns(
        {
            "item": monotonically_increasing_id(),
            "sketch": sketch,
            "hits_needed": greatest(F.size(sketch) - max_missing, lit(1)),
        }
    )


def _find_candidate_docs(
    docs: DataFrame, bloom_filters: list[np.ndarray], shingle_size: int
) -> DataFrame:
    """Return the documents with at least one shingle that passes both Bloom filters.

    ``probes`` holds the shingles that may be in a sketch, and ``shared`` holds all those that may be in an item.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(bloom_filters)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch_filter, item_filter = broadcast_filters.value
        for chunk in chunk_batches(batches):
            doc_shingles = _shingles(chunk, shingle_size)
            shared = doc_shingles.where(
                _might_contain(item_filter, doc_shingles.values)
            )
            probes = shared.where(_might_contain(sketch_filter, shared.values))
            columns = {
                "doc_id": chunk["doc_id"],
                "probes": probes.to_arrow(),
                "shared": shared.to_arrow(),
            }
            yield pa.record_batch(columns).filter(probes.sizes > 0)

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        probe_batches, "doc_id long, probes array<long>, shared array<long>"
    ).select(
        monotonically_increasing_id().alias("suspect"),
        "doc_id",
        array_distinct("probes").alias("probes"),
        array_distinct("shared").alias("shared"),
    )


def _shingles(chunk: pa.RecordBatch, shingle_size: int) -> Ragged:
    return shingles(
        word_hashes(pc.utf8_lower(chunk["text"]), WHITESPACE_AND_PUNCTUATION),
        shingle_size,
    )


def _build_bloom_filter(items: DataFrame, column: str, n_words: int) -> np.ndarray:
    """Build a Bloom filter in Spark, so the driver collects at most ``n_words`` rows for any benchmark size."""
    hashes = items.select(explode(column).alias("hash"))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
            for offset in _BIT_FIELDS
        )
    )
    word_index = col("hash").bitwiseAND(2 ** _BIT_FIELDS[0] - 1) % n_words
    nonzero_words = (
        hashes.groupBy(word_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom_filter[
        (hashes & (2 ** _BIT_FIELDS[0] - 1)).astype(np.int64) % len(bloom_filter)
    ]
    return (
        np.bitwise_and.reduce(
            [words >> ((hashes >> offset) & 63) for offset in _BIT_FIELDS]
        )
        & 1
        == 1
    )
