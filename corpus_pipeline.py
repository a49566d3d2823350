"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the previous stage's output. ``sf_dir`` is
the directory with the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from quayside.llm.decontamination import drop_contaminated, find_contamination
from quayside.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from quayside.llm.packing import pack
from quayside.llm.quality import filter_by_quality_score, train_quality_model
from quayside.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    tokenizer_file,
    training_labels,
)
from quayside.llm.secret_scan import find_secrets, redact_secrets
from quayside.llm.tables import read_corpus_table, materialize
from quayside.llm.tokenization import tokenize_into_pieces


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents. Null text is scored as empty text."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = train_quality_model(
        training_docs, training_labels(spark, sf_dir, "quality")
    )
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts count as duplicates."""
    return drop_near_duplicates(docs, duplicate_classes(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and very short texts never match."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely credentials, except widely copied examples, and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs, find_secrets(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and packed position. Null or empty text is one end token."""
    pieces = tokenize_into_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
