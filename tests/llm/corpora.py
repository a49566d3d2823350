"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two WORDS",
    "naïve ÉCOLE\u00a0no-break \u2003 wide 😀 astral\x00nul\x0bvertical\x1cseparator\x85next",
    "x" * 30_000,
    "again " * 20_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score label features fold count id kind size node other class_id bucket spans text_hash start end row key_0 tie "
    "place position _slice role block host path suffix vector rank offset sequence_id shard slot with.dot"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "ba",
        "ko",
        "ri",
        "tun",
        "mel",
        "sa",
        "vé",
        "po",
        "dri",
        "ul",
        "ne",
        "zo",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame, with extra columns to catch column name collisions."""
    texts = list(texts)
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )
