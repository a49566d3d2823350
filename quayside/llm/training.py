"""Shared classifier utilities: bounded sampling of labelled rows, and gradient-boosted tree training and scoring."""

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from quayside.session import cached

_ROWS_PER_TRAINING_TASK = 25_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_rows`` labelled documents totalling up to ``max_bytes`` of text.

    Documents are sampled by id hash, so the sample is deterministic, and texts are never truncated. Null ids
    and labels are ignored. An id with several labels takes the highest.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    order = [xxhash64("doc_id"), "doc_id"]
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))

    # Both broadcasts and the window hold at most max_rows rows.
    sampled = texts.join(
        broadcast(doc_labels.orderBy(*order).limit(max_rows)), "doc_id"
    )
    n_bytes = F.sum(octet_length("text")).alias("bytes")
    sizes = sampled.groupBy("doc_id", "label").agg(count("*").alias("rows"), n_bytes)
    window = Window.orderBy(*order)
    within_limits = (F.sum("rows").over(window) <= max_rows) & (
        F.sum("bytes").over(window) <= max_bytes
    )
    candidates = sizes.where(
        (col("rows") <= max_rows) & (col("bytes") <= max_bytes)
    ).withColumn("fits", within_limits)
    return texts.join(
        broadcast(candidates.where("fits").select("doc_id", "label")), "doc_id"
    )


def fit_trees(
    examples: DataFrame, n_trees: int, max_depth: int
) -> GBTClassificationModel | None:
    """Fit a GBT classifier on the ``features`` array and a 0/1 ``label``. Return None if there are no examples."""
    with cached(examples.select("features", col("label").cast("double"))) as train_df:
        n_rows = train_df.count()
        if n_rows == 0:
            return None
        # Boosting runs a job per level of every tree, so use only as many partitions as the row count requires.
        n_partitions = -(-n_rows // _ROWS_PER_TRAINING_TASK)
        sorted_df = train_df.repartition(n_partitions).sortWithinPartitions(
            "features", "label"
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, maxBins=128, stepSize=0.3, seed=0
        )
        with cached(
            sorted_df.withColumn("features", array_to_vector("features"))
        ) as vectors:
            return classifier.fit(vectors)


def with_tree_score(df: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """Replace the ``features`` array with ``tree_score``: the probability of label 1, or 0 if ``model`` is None."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    if model is None:
        return df.select(*passthrough_cols, lit(0.0).alias("tree_score"))
    scored = model.transform(df.withColumn("features", array_to_vector("features")))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("tree_score")
    )
