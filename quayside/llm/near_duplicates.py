"""Cluster near-duplicate documents by their bags (multisets) of word shingles.

Two texts share an edge if their weighted Jaccard similarity, the size of the bags' intersection over that of their
union, meets a threshold. Each connected component is a duplicate class.

1. Texts with identical words are deduplicated first, so exact copies generate no candidate pairs.
2. BagMinHash signatures are split into bands for locality-sensitive hashing (LSH), and texts that agree in a band
   share a bucket. With the defaults, the false-negative rate is 3e-6 at the threshold and 7e-9 at similarity 0.85.
3. Small buckets are expanded into candidate pairs.
4. Large buckets, caused by many near duplicates or by a common passage, are never expanded into pairs. Each of
   their texts is compared with a central text, and those that match form a preliminary cluster (the ``clan``
   column). Edges between clusters are then found exactly by prefix filtering on the texts' rarest shingles (Xiao et
   al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
5. Every candidate pair is verified against the full bags.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from quayside.llm.arrays import (
    Ragged,
    chunk_batches,
    value_counts_per_row,
    mix64,
    concat_ranges,
)
from quayside.llm.bag_minhash import band_buckets, minhash_signatures
from quayside.llm.components import component_roots
from quayside.llm.tables import TempTables, broadcast_if_small, materialize
from quayside.llm.words import shingles, word_hashes
from quayside.operators.lookup import lookup

SHINGLE_WORDS = 5
SIMILARITY = 0.8

_DIGEST = ["digest_high", "digest_low"]
_CHUNK_BYTES = 3 * 2**20
# Avoids writing temp tables as many small files when the session has many shuffle partitions.
_DOCUMENTS_PER_FILE = 5_000
_PARITY_WORDS = 16
# Tolerance that keeps floating-point rounding in the filters from rejecting pairs at the threshold.
_MARGIN = 1e-6


def duplicate_classes(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    width: int = SHINGLE_WORDS,
    bands: int = 32,
    rows_per_band: int = 5,
    crowded_above: int = 8,
) -> DataFrame:
    """Return ``doc_id, class_id`` for every row, where ``class_id`` is the smallest id in its duplicate class.

    Case and whitespace are ignored. A text of fewer than ``width`` words matches only texts with identical words, and
    null and empty texts form one class. Rows that share an id are one document, which can match through any of their
    texts. Rows with a null id are not compared and get a null class. ``crowded_above`` is the size above which a
    bucket counts as large, and only selects the search strategy.
    """
    texts = docs.select(docs["doc_id"].cast("long"), "text")
    with TempTables(docs.sparkSession, "near-duplicates") as temp:
        signatures = temp.store(_compute_signatures(texts, width, bands, rows_per_band))
        n_files = max(
            signatures.count() // _DOCUMENTS_PER_FILE,
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        def store(df: DataFrame) -> DataFrame:
            return temp.store(df.coalesce(n_files))

        by_digest = signatures.dropna(subset="doc_id").groupBy(*_DIGEST)
        distinct = store(
            by_digest.agg(
                F.min("doc_id").alias("node"), first("buckets").alias("buckets")
            )
        )
        members = store(_shared_buckets(distinct, crowded_above))
        candidate_ids = store(members.select(col("node").alias("doc_id")).distinct())
        bags = store(
            _build_shingle_bags(
                texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"),
                width,
            )
        )

        centre_pairs = store(
            _pair_with_central_texts(members.where(col("n_members") > crowded_above))
        )
        cluster_edges = store(
            _verified(centre_pairs.where("node != other"), bags, threshold)
        )
        clusters = centre_pairs.select("node").join(cluster_edges, "node", "left")
        clusters = clusters.select("node", coalesce("other", "node").alias("clan"))
        prefixes = store(
            _build_prefix_index(bags.join(clusters, "node", "left_semi"), threshold)
        )
        prefixes = store(
            _cross_component_prefixes(prefixes.join(clusters, "node"), threshold)
        )
        candidates = _small_bucket_pairs(members).union(
            _cross_component_pairs(prefixes, bags, threshold)
        )
        edges = store(_verified(candidates.distinct(), bags, threshold)).union(
            cluster_edges
        )

        endpoints = greatest("node", "other").alias("high"), least(
            "node", "other"
        ).alias("low")
        doc_nodes = store(
            lookup(
                signatures.drop("buckets"), distinct.drop("buckets"), _DIGEST
            ).select("doc_id", "node")
        )
        roots = component_roots(
            edges.union(_same_id_edges(doc_nodes)).select(*endpoints), temp
        )
        class_id = when(col("doc_id").isNotNull(), coalesce("root", "node"))
        classes = lookup(doc_nodes, roots, ["node"]).select(
            "doc_id", class_id.alias("class_id")
        )
        return materialize(classes.coalesce(n_files), "duplicate-classes")


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row with the smallest id per duplicate class, preserving all columns. All null-id rows are kept."""
    id_counts = classes.dropna().groupBy("doc_id", "class_id").count()
    duplicates = materialize(
        id_counts.where("doc_id != class_id or count > 1"), "surplus-documents"
    )
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )

    repeated_ids = duplicates.where("doc_id = class_id").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            docs.join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduped.select(*(f"`{name}`" for name in docs.columns))


def _compute_signatures(
    texts: DataFrame, width: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute a 128-bit digest of each row's words and its LSH ``buckets``. Texts without shingles get no buckets."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            words = word_hashes(pc.utf8_lower(chunk["text"]))
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, words.lists())), "<i8"
            ).reshape(-1, 2)
            elements, weights = value_counts_per_row(shingles(words, width))
            buckets = band_buckets(
                minhash_signatures(elements, weights, bands * rows_per_band), bands
            )
            has_shingles = elements.sizes > 0
            bucket_lists = Ragged.of_sizes(
                buckets[has_shingles].ravel(), has_shingles * bands
            ).to_arrow()
            yield pa.record_batch(
                [chunk["doc_id"], *digests.T, bucket_lists],
                names=["doc_id", *_DIGEST, "buckets"],
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, digest_high long, digest_low long, buckets array<long>",
    )


def _build_shingle_bags(texts: DataFrame, width: int) -> DataFrame:
    """Encode each text's shingle ``bag`` as a set, with a distinct element for every occurrence of a shingle.

    Each element also flips one bit of the ``parity`` bitmap. The Hamming distance between two bitmaps is a lower bound
    on the size of the bags' symmetric difference.
    """

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes = shingles(word_hashes(pc.utf8_lower(chunk["text"])), width)
            distinct, weights = value_counts_per_row(hashes)
            bag = Ragged(
                mix64(
                    np.repeat(distinct.values, weights)
                    + concat_ranges(0, weights).astype(np.uint64)
                ),
                hashes.offsets,
            )
            parity = np.zeros((chunk.num_rows, _PARITY_WORDS), np.uint64)
            np.bitwise_xor.at(
                parity,
                (bag.owners(), (bag.values >> 6) % _PARITY_WORDS),
                1 << (bag.values & 63),
            )
            parities = Ragged.of_sizes(
                parity.ravel(), np.full(chunk.num_rows, _PARITY_WORDS)
            )
            columns = [chunk["doc_id"], bag.sizes, bag.to_arrow(), parities.to_arrow()]
            yield pa.record_batch(
                columns, names=["node", "weight", "bag", "parity"]
            ).filter(bag.sizes > 0)

    bags = texts.mapInArrow(
        build_bags, "node long, weight long, bag array<long>, parity array<long>"
    )
    return bags.withColumn("bag_hash", xxhash64("bag")).dropDuplicates(
        ["node", "bag_hash"]
    )


def _shared_buckets(distinct_texts: DataFrame, crowded_above: int) -> DataFrame:
    """Return the members of buckets with more than one text. A text's ``centrality`` is the sum of its bucket sizes."""
    entries = distinct_texts.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .where("n_members > 1")
    )
    window = Window.partitionBy("node")
    members = lookup(entries, bucket_sizes, ["bucket"]).where("n_members > 1")
    return members.withColumns(
        {
            "centrality": F.sum("n_members").over(window),
            "in_crowd": F.max("n_members").over(window) > crowded_above,
        }
    )


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Pair each text that appears only in small buckets with the other members of those buckets."""
    small_bucket_members = members.where("not in_crowd").select("bucket", "node")
    others = members.select("bucket", col("node").alias("other"), "in_crowd")
    return (
        small_bucket_members.join(others, "bucket")
        .where("in_crowd or node > other")
        .select("node", "other")
    )


def _pair_with_central_texts(large_bucket_members: DataFrame) -> DataFrame:
    """Pair each text with the text (``other``) that most often has the highest centrality in its buckets."""
    centres = large_bucket_members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    votes = (
        lookup(large_bucket_members, centres, ["bucket"])
        .groupBy("node", "centre")
        .count()
    )
    return votes.groupBy("node").agg(
        F.max(struct("count", "centre"))["centre"]["node"].alias("other")
    )


def _build_prefix_index(bags: DataFrame, threshold: float) -> DataFrame:
    """Return each bag's prefix: the elements that could be the rarest one it shares with a similar bag.

    ``reach`` counts an element and all more frequent ones in its bag. It is an upper bound on the overlap when that
    element is the rarest one shared.
    """
    elements = bags.select(
        "node", "bag_hash", "weight", explode("bag").alias("element")
    )
    doc_frequencies = elements.groupBy("element").count().where("count > 1")
    frequency_window = Window.partitionBy("node", "bag_hash").orderBy(
        desc("count"), "element"
    )
    shared = lookup(elements, doc_frequencies, ["element"]).where("count > 1")
    ranked = shared.withColumn("reach", row_number().over(frequency_window))
    return ranked.where(col("reach") >= threshold * col("weight") - _MARGIN).drop(
        "count"
    )


def _cross_component_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Keep prefix elements that could connect two clusters. ``in_majority`` flags an element's most common cluster."""
    per_cluster = prefixes.groupBy("element", "clan").agg(
        count("*").alias("holders"), F.min("weight").alias("weight")
    )
    per_element = per_cluster.groupBy("element").agg(
        count("*").alias("n_clans"),
        F.min("weight").alias("lightest"),
        F.max(struct("holders", "clan"))["clan"].alias("majority"),
    )
    joined = lookup(prefixes, per_element.where("n_clans > 1"), ["element"])
    feasible = joined.where(
        col("reach") >= _min_overlap(col("weight") + col("lightest"), threshold)
    )
    return feasible.select(
        *prefixes.columns, (col("clan") == col("majority")).alias("in_majority")
    )


def _cross_component_pairs(
    prefixes: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-cluster pairs that share a prefix element and pass the positional (``reach``) and parity filters."""
    entries = prefixes.join(
        bags.select("node", "bag_hash", "parity"), ["node", "bag_hash"]
    )
    total_weight = col("a.weight") + col("b.weight")
    min_overlap = _min_overlap(total_weight, threshold)
    hamming_distance = expr(
        " + ".join(
            f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(_PARITY_WORDS)
        )
    )
    return (
        entries.where("not in_majority")
        .alias("a")
        .join(entries.alias("b"), "element")
        .where("a.clan != b.clan and (b.in_majority or a.node > b.node)")
        .where(
            (least("a.reach", "b.reach") >= min_overlap)
            & (hamming_distance <= total_weight - 2 * min_overlap)
        )
        .select("a.node", col("b.node").alias("other"))
    )


def _min_overlap(total_weight: Column, threshold: float) -> Column:
    return total_weight * (threshold / (1 + threshold)) - _MARGIN


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""
    other_bags = bags.select(col("node").alias("other"), col("bag").alias("other_bag"))
    joined = pairs.join(bags.select("node", "bag"), "node").join(other_bags, "other")
    min_overlap = _min_overlap(size("bag") + size("other_bag"), threshold)
    return joined.where(
        size(array_intersect("bag", "other_bag")) >= min_overlap
    ).select("node", "other")


def _same_id_edges(doc_nodes: DataFrame) -> DataFrame:
    """Return edges connecting the texts of rows that share a ``doc_id``."""
    non_null = doc_nodes.dropna()
    bounds = non_null.groupBy("doc_id").agg(
        F.min("node").alias("other"), F.max("node").alias("highest")
    )
    return (
        non_null.join(bounds.where("other < highest"), "doc_id")
        .where("node > other")
        .select("node", "other")
    )
