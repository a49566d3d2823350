"""Detect credentials in text, using owner counts to distinguish likely live ones from widely copied examples.

Regex patterns only identify candidates. A key from documentation appears in many owners' repositories, while a
leaked key is confined to one owner, however often it is copied. The scan therefore counts distinct repositories and
owners per candidate hash across the corpus. Only hashes are shuffled or stored, never the credentials themselves,
and all processing uses Spark's built-in functions.
"""

from codecs import BOM_UTF32_BE
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    decode,
    encode,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.tables import MAX_BROADCAST_IDS, materialize
from quayside.operators.lookup import lookup


class Detector(NamedTuple):
    """A credential pattern: the ``value`` regex after the ``lead`` prefix, with minimum value length ``shortest``."""

    kind: str
    value: str
    shortest: int
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"({self.lead})({self.value})"


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Detector("access", "AKIA[A-Z0-9]+", 20),
    Detector("hex", "[0-9a-f]{24,}", 24),
)
# Matches from these detectors are reported only if classified as live.
EXTRA_DETECTORS = (
    Detector(
        "prefixed",
        r"(?<![A-Za-z0-9])(?:gh[oprsu]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        20,
    ),
    Detector("bearer", "[A-Za-z0-9+/_.~=-]+", 20, "Bearer +"),
    Detector("url_password", r"[^\s/@]+(?=@)", 6, r"://[^\s/:@]+:"),
    Detector("private_key", r"[A-Za-z0-9+/=\s]+", 64, "PRIVATE KEY-----"),
)
DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS

# A value is an example if it reaches the owner threshold, or the repository threshold with more than one owner.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 20

# Placeholder credentials used in templates and documentation.
_PLACEHOLDER = r"(?i)example|changeme|placeholder|redacted|dummy|sample|your[_-]|xxxx|^pass(?:word|wd)\d*$"
_MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    repo_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per candidate secret, with its position, repository and owner counts, and verdict.

    The columns are ``doc_id, text_hash, kind, match_start, start, end, value_hash, n_repositories, n_owners, verdict``.
    The value spans ``start`` to ``end``. The full match, with a prefix such as ``token=``, begins at ``match_start``.

    The verdict is ``example`` for a widely shared value, otherwise ``live``, or ``placeholder`` if it doesn't look like
    a credential. Positions are zero-based code point offsets, and ``end`` is exclusive. Null texts have no candidates.
    A null owner or repository counts as one distinct value. Documents are keyed by id and text, so duplicate rows are
    reported once.
    """
    candidates = materialize(
        _find_candidates(docs, repo_col, owner_col), "secret-candidates"
    )
    by_owner = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    counts = by_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    findings = lookup(
        candidates.drop("owner", "repository").distinct(), counts, ["value_hash"]
    )
    return findings.withColumn("verdict", verdict).drop("looks_live")


def secret_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id, spans`` for every row, with a sorted, possibly empty array of ``start, rank, end, kind``.

    Each base detector match produces a span over the full match, including its prefix. Each credential classified
    as live produces a span of kind ``live`` over its value.
    """
    kinds = [*(detector.kind for detector in BASE_DETECTORS), "live"]
    tagged = findings.withColumn("kind", explode(array("kind", "verdict"))).where(
        col("kind").isin(kinds)
    )
    start = when(col("kind") == "live", col("start")).otherwise(col("match_start"))
    span = struct(
        start.alias("start"),
        array_position(lit(kinds), col("kind")).alias("rank"),
        "end",
        "kind",
    )
    doc_spans = tagged.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    joined = lookup(
        docs.select("doc_id", xxhash64("text").alias("text_hash")),
        doc_spans,
        ["doc_id", "text_hash"],
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask credentials classified as live in ``text``, keeping all rows and columns. Overlapping spans are merged."""
    live = materialize(
        findings.where("verdict = 'live'").select(
            "doc_id", "text_hash", "start", "end"
        ),
        "live-secrets",
    )
    tmp_col = f"stretches_{uuid4().hex}"
    segments = _unmasked_segments(live).withColumnRenamed("stretches", tmp_col)
    if live.count() <= MAX_BROADCAST_IDS // 4:
        segments = broadcast(segments)
    join_condition = docs["doc_id"].eqNullSafe(segments["doc_id"]) & (
        xxhash64(docs["text"]) == segments["text_hash"]
    )
    joined = docs.join(segments, join_condition, "left").select(docs["*"], tmp_col)
    masked = when(col(tmp_col).isNull(), col("text")).otherwise(
        _mask_text(col("text"), col(tmp_col), mask)
    )
    return joined.withColumn("text", masked).drop(tmp_col)


def _find_candidates(docs: DataFrame, repo_col: str, owner_col: str) -> DataFrame:
    """Find each detector's leftmost non-overlapping matches, dropping values below its minimum length.

    Splitting a text on a pattern gives the segments between matches, and a running sum of segment and match lengths
    gives the offsets. The cost is therefore linear in the text length, regardless of the number of matches.
    """
    text = col("text")
    texts = docs.select(
        "doc_id",
        "text",
        col(repo_col).alias("repository"),
        col(owner_col).alias("owner"),
    )
    scans = array(
        *(
            when(text.rlike(detector.pattern), _scan(text, detector))
            for detector in DETECTORS
        )
    )
    scanned = texts.withColumn("scan", explode(array_compact(scans))).withColumn(
        "text_hash", xxhash64("text")
    )
    doc_keys = ["doc_id", "text_hash", "repository", "owner"]
    matches = scanned.select(
        *doc_keys,
        "scan.kind",
        "scan.shortest",
        posexplode("scan.matches").alias("at", "match"),
    )

    value = col("match.value")
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    feature_cols = {
        "lead_length": F.length("match.lead"),
        "length": F.length(value),
        "advance": F.length("match.before") + F.length("match.lead") + F.length(value),
        "value_hash": sha2(value, 256),
        "looks_live": has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER),
    }
    # Deduplicate so that each window partition contains the matches from a single copy of the text.
    features = matches.withColumns(feature_cols).drop("match").distinct()
    running_window = Window.partitionBy(*doc_keys, "kind").orderBy("at")
    candidates = features.withColumn(
        "end", F.sum("advance").over(running_window)
    ).where("length >= shortest")
    offset_exprs = [
        "`end` - length - lead_length as match_start",
        "`end` - length as start",
        "`end`",
    ]
    return candidates.selectExpr(
        *doc_keys, "kind", *offset_exprs, "value_hash", "looks_live"
    )


def _scan(text: Column, detector: Detector) -> Column:
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        split(text, detector.pattern).alias("before"),
        regexp_extract_all(text, pattern, 1).alias("lead"),
        regexp_extract_all(text, pattern, 2).alias("value"),
    )
    return struct(
        lit(detector.kind).alias("kind"),
        lit(detector.shortest).alias("shortest"),
        matches.alias("matches"),
    )


def _unmasked_segments(spans: DataFrame) -> DataFrame:
    """Return the ordered segments outside each text's spans as ``stretches``. The last has a null ``end``."""
    preceding = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("covered", zeroifnull(F.max("end").over(preceding)))
    gap_segment = expr(
        "if(start >= covered, struct(covered as start, start as `end`), null)"
    )
    last_segment = expr("struct(max(`end`) as start, bigint(null) as `end`)")
    segments = array_append(sort_array(collect_list(gap_segment)), last_segment)
    return gaps.groupBy("doc_id", "text_hash").agg(segments.alias("stretches"))


def _mask_text(text: Column, segments: Column, mask: str) -> Column:
    """Join the segments with ``mask``. Slicing fixed-width UTF-32 avoids scanning the text to find each offset."""

    def extract_segment(utf32: Column, segment: Column) -> Column:
        length = coalesce(4 * (segment["end"] - segment["start"]), F.length(utf32))
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return decode(
            concat(lit(BOM_UTF32_BE), substr(utf32, 4 * segment["start"] + 1, length)),
            "UTF-32",
        )

    def join_segments(utf32: Column) -> Column:
        return array_join(
            transform(segments, lambda segment: extract_segment(utf32, segment)), mask
        )

    # Wrap the text in a single-element array so that it is encoded once for all segments.
    return transform(array(encode(text, "UTF-32")), join_segments)[0]
