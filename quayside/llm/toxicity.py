"""Score document toxicity with gradient-boosted trees over a few dense features.

The features are lexicon word densities, proximity to second-person pronouns, and the rates of uppercase letters,
punctuation and obfuscated spelling. A short fixed lexicon is combined with a learned lexicon of words and stems
specific to toxic training texts, so the filter works in the languages that the labels cover. Training features are
computed out of fold to avoid target leakage. Isotonic regression on a held-out fold calibrates the tree scores into
probabilities. Scoring is a single pass over the full texts, without a shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, desc, expr, lit, pmod

from quayside.llm.arrays import Ragged, chunk_batches, value_counts_per_row
from quayside.llm.tables import TempTables
from quayside.llm.training import fit_trees, sample_labelled_docs, with_tree_score
from quayside.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    byte_mask,
    hash_spans,
    utf8_bytes,
    word_hashes,
    word_spans,
)

# Common English insults, counted regardless of the learned lexicon.
INSULTS = "asshole bastard bitch dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid"
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu toi ton vous votre tú usted ustedes vosotros"
# Leetspeak characters and the letters they map to.
DISGUISES, DISGUISED = b"013457@$", b"oieastas"

# A word's terms are the full word and its prefixes of these byte lengths, which match inflected forms of a known stem.
_STEM_BYTES = (4, 5, 6)
# Minimum log odds for each tier of lexicon words.
_EVIDENCE_TIERS = (1.0, 2.0, 3.0, 4.5)
# Cap on how much a single text can contribute to a term's count.
_USES_PER_TEXT = 3
_PROXIMITY_WINDOW = 4
_FOLDS = 5


class Lexicon(NamedTuple):
    """Term hashes and their toxicity log odds: one column per held-out fold, then one for the full sample."""

    terms: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` (toxicity probability), scoring rows independently. Null text counts as empty."""
        texts = docs.select(
            docs["doc_id"].cast("long"), lit(_FOLDS).alias("fold"), "text"
        )
        scored = self.calibration.transform(
            with_tree_score(_with_features(texts, self.lexicon), self.trees)
        )
        return scored.select("doc_id", "score")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 128 * 2**20,
    max_terms: int = 50_000,
    trees: int = 15,
    max_depth: int = 4,
) -> ToxicityModel:
    """Fit the model to ``labels``, which has ``doc_id`` and ``label`` (1 for toxic, 0 for clean).

    Training samples at most ``max_rows`` labelled documents and ``max_bytes`` of text, deduplicates them by text, and
    keeps at most ``max_terms`` terms. If there are no labelled documents, every text scores 0.
    """
    spark = docs.sparkSession
    deduped = (
        sample_labelled_docs(docs, labels, max_rows, max_bytes)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    with TempTables(spark, "toxicity") as temp_tables:
        sample = temp_tables.store(
            deduped.withColumn("fold", pmod(F.hash("text"), lit(_FOLDS)))
        )
        lexicon = _learn_lexicon(sample, max_terms)
        examples = temp_tables.store(_with_features(sample, lexicon))
        gbt_model = fit_trees(examples.where("fold > 0"), trees, max_depth)

        # Anchor points at (0, 0) and (1, 1) stabilise the calibration when its fold is tiny or has only one class.
        anchors = spark.range(2, numPartitions=1).select(col("id").cast("double"), "id")
        holdout = (
            with_tree_score(examples.where("fold = 0"), gbt_model)
            .select("tree_score", "label")
            .union(anchors)
        )
        calibration = IsotonicRegression(
            featuresCol="tree_score", predictionCol="score"
        ).fit(holdout)
    return ToxicityModel(lexicon, gbt_model, calibration)


def _learn_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Build a lexicon of terms that occur in at least two toxic texts and rarely in clean ones."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            terms = _hash_terms(chunk["text"])
            # Deduplicate each word's terms, since a short word is identical to its stems.
            is_distinct = np.diff(terms.values, axis=1, prepend=np.uint64(0)) != 0
            doc_terms = Ragged(
                terms.values.ravel(), terms.offsets * is_distinct.shape[1]
            ).where(is_distinct.ravel())
            unique_terms, counts = value_counts_per_row(doc_terms)
            columns = {
                "term": unique_terms.values.view(np.int64),
                "uses": np.minimum(counts, _USES_PER_TEXT),
            }
            yield pa.record_batch(
                columns
                | {
                    name: chunk[name].take(unique_terms.owners())
                    for name in ("fold", "label")
                }
            )

    def out_of_fold_log_odds(fold: int) -> str:
        toxic, clean = (
            f"sum(if(label = {label} and fold != {fold}, uses, 0))" for label in (1, 0)
        )
        return f"float(if({toxic} > {_USES_PER_TEXT}, ln(({toxic} + 0.5) / ({clean} + 0.5)), 0))"

    term_counts = sample.mapInArrow(
        count_terms, "term long, uses long, fold int, label int"
    )
    log_odds = array(*(expr(out_of_fold_log_odds(fold)) for fold in range(_FOLDS + 1)))
    candidates = (
        term_counts.groupBy("term")
        .agg(log_odds.alias("evidence"))
        .where(array_max("evidence") >= _EVIDENCE_TIERS[0])
    )
    top_terms = (
        candidates.orderBy(desc(array_max("evidence")), "term")
        .limit(max_terms)
        .toArrow()
    )
    log_odds_by_fold = np.array(top_terms["evidence"].to_pylist(), np.float32).reshape(
        -1, _FOLDS + 1
    )
    return Lexicon(top_terms["term"].to_numpy().view(np.uint64), log_odds_by_fold)


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``features``, computed from the lexicon that excludes the row's ``fold``."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            columns = [
                *_lexical_features(chunk["text"], chunk["fold"].to_numpy(), lexicon),
                *_style_features(chunk["text"]),
            ]
            features = Ragged.of_sizes(
                np.column_stack(columns).ravel(), np.full(chunk.num_rows, len(columns))
            )
            yield chunk.drop_columns("text").append_column(
                "features", features.to_arrow()
            )

    return texts.mapInArrow(
        featurise,
        f"{texts.drop('text').schema.toNullable().toDDL()}, features array<double>",
    )


def _hash_terms(texts: pa.Array) -> Ragged:
    """Return one row per lowercased, deobfuscated word: its stem hashes followed by its full-word hash."""
    lowered = utf8_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        lowered.values.tobytes().translate(bytes.maketrans(DISGUISES, DISGUISED)),
        np.uint8,
    )
    starts, lengths = word_spans(
        Ragged(normalised, lowered.offsets), WHITESPACE_AND_PUNCTUATION
    )
    term_lengths = [*(np.minimum(lengths, size) for size in _STEM_BYTES), lengths]
    return Ragged(
        np.column_stack(
            [hash_spans(normalised, starts.values, n) for n in term_lengths]
        ),
        starts.offsets,
    )


def _lexical_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> Iterator[np.ndarray]:
    """Yield counts and densities of lexicon words, second-person words, and lexicon words near second-person words."""
    terms = _hash_terms(texts)
    words = Ragged(terms.values[:, -1], terms.offsets)
    doc_idx = terms.owners()
    lexicon_idx = (
        pc.index_in(terms.values.ravel(), pa.array(lexicon.terms))
        .fill_null(-1)
        .to_numpy()
    )
    matches = np.flatnonzero(lexicon_idx >= 0)
    log_odds = np.zeros(len(doc_idx))
    word_idx = matches // terms.values.shape[1]
    np.maximum.at(
        log_odds,
        word_idx,
        lexicon.evidence[lexicon_idx[matches], folds[doc_idx[word_idx]]],
    )

    is_insult, is_pronoun = (
        np.isin(words.values, word_hashes(pa.array([word_list])).values)
        for word_list in (INSULTS, SECOND_PERSON)
    )
    is_near_pronoun = np.zeros(len(doc_idx), bool)
    pronoun_idx = np.flatnonzero(is_pronoun)
    for distance in range(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1):
        neighbours = np.clip(pronoun_idx + distance, 0, len(doc_idx) - 1)
        is_near_pronoun[neighbours[doc_idx[neighbours] == doc_idx[pronoun_idx]]] = True

    weakest, weak, strong, strongest = (
        is_insult | (log_odds >= threshold) for threshold in _EVIDENCE_TIERS
    )
    # Weak-tier words occur in any sufficiently long text, so they get a density feature but no raw count.
    yield from (
        words.where(mask).sizes
        for mask in (strongest, strong, is_insult, strong & is_near_pronoun)
    )
    yield value_counts_per_row(words.where(strong))[0].sizes
    for mask in (
        strongest,
        strong,
        weak,
        weakest,
        is_insult,
        is_pronoun,
        weak & is_near_pronoun,
    ):
        yield words.where(mask).sizes / np.maximum(words.sizes, 1)
    yield np.log1p(words.sizes)


def _style_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield per-byte rates of uppercase letters, ``!`` and ``?``, all punctuation, and obfuscation inside words."""
    text = utf8_bytes(texts)
    is_letter = byte_mask(text.values, string.ascii_letters.encode())
    obfuscated = np.pad(
        byte_mask(text.values, DISGUISES + b"*#%")
        & np.roll(is_letter, 1)
        & np.roll(is_letter, -1),
        1,
    )
    obfuscated[text.offsets] = obfuscated[text.offsets + 1] = False
    char_classes = (string.ascii_uppercase.encode(), b"!?", string.punctuation.encode())
    for mask in (
        *(byte_mask(text.values, chars) for chars in char_classes),
        obfuscated[1:-1],
    ):
        yield text.where(mask).sizes / np.maximum(text.sizes, 1)
