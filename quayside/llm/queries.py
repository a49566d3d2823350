"""Corpus operators with their production parameters, exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from quayside.llm.decontamination import contamination_report, find_contamination
from quayside.llm.language_model import score_documents
from quayside.llm.near_duplicates import duplicate_classes
from quayside.llm.packing import pack
from quayside.llm.quality import train_quality_model
from quayside.llm.search import quantize_vectors, top_k
from quayside.llm.secret_scan import BASE_DETECTORS, find_secrets, secret_spans
from quayside.llm.sharding import assign_shards
from quayside.llm.tables import assign_fold, read_corpus_table
from quayside.llm.tokenization import tokenize_into_pieces
from quayside.llm.toxicity import train_toxicity_model
from quayside.llm.url_filter import Rule, classify_urls, seed_labels, train_url_model

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 2048
SHARDS = 40
NEIGHBOURS = 5
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# One fold is held out from training for model evaluation.
_CLASSIFIER_FOLDS, _LANGUAGE_MODEL_FOLDS = 5, 10


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _to_predictions(
        docs.select("doc_id", model.score("text").alias("score")), QUALITY_THRESHOLD
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and containment score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model of the corpus and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(
        docs, held_out=assign_fold("doc_id", _LANGUAGE_MODEL_FOLDS) == 0
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's smallest id."""
    return duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def secret_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and a digest of the base detectors' spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_spans(docs, find_secrets(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("live")).cast("long").alias("n_live"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is flagged."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _to_predictions(model.score(docs), TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and by which rule. The model is trained on the crawl's seed labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(pages, seed_labels(pages)), URL_RULES)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size (including the header) and text checksum.

    Shards are balanced by row count. Adding a shard redistributes all rows, so ``grown_shard`` is always null.
    """
    text = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "row_number",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth vector, by inner product after quantization."""
    vectors = quantize_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, NEIGHBOURS)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id, label`` from ``label_col`` of the labels table, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        assign_fold("doc_id", _CLASSIFIER_FOLDS) != 0
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = assign_fold("doc_id", _CLASSIFIER_FOLDS) == 0
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
