"""Allow or block URLs: by rules where one fits, and otherwise by gradient-boosted trees on lexical features.

The features are lengths, depths, digit ratios, character entropy, parameter counts and statistics of the host's
suffix. All are built-in expressions, and no page is read.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.tables import broadcast_if_small, materialize
from quayside.llm.training import fit_trees, with_tree_score

# Words that mark a host as advertising, adult, gambling, pill-selling or spam.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A suffix's share of blocked URLs starts from that of all labels, as if it had so many more of them.
_PRIOR_LABELS = 20


class Rule(NamedTuple):
    """Fits a host and all its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    suffixes: DataFrame
    trees: GBTClassificationModel | None


def seed_labels(
    pages: DataFrame,
    abuse_words: Sequence[str] = ABUSE_WORDS,
    trusted_hosts: int = 1_000,
) -> DataFrame:
    """``url, label`` for a crawl that nobody has labelled yet.

    URLs whose host has an abuse word get 1, and those of the ``trusted_hosts`` largest other hosts get 0.
    """
    urls = _with_url_parts(pages.select("url")).where("host != ''")
    is_abusive = arrays_overlap(split("host", "[^a-z]+"), lit(list(abuse_words)))
    largest = (
        urls.where(~is_abusive)
        .groupBy("host")
        .count()
        .orderBy(desc("count"), "host")
        .limit(trusted_hosts)
    )
    known = urls.join(broadcast(largest), "host", "left").where(
        is_abusive | col("count").isNotNull()
    )
    return known.select("url", is_abusive.cast("int").alias("label"))


def train_url_model(
    pages: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    trees: int = 15,
    depth: int = 4,
) -> UrlModel:
    """Fit trees to at most ``max_rows`` of ``labels``, which has ``url`` and ``label``, 1 to block and 0 to allow.

    Suffix statistics cover all pages and all labels. Null URLs and labels are ignored, and a URL with several labels
    takes the highest. Without any label, the model allows everything.
    """
    by_url = labels.select("url", "label").dropna().groupBy("url")
    known = materialize(by_url.agg(F.max("label").alias("label")), "url-labels")
    overall = known.agg(zeroifnull(avg("label"))).first()[0]
    blocked_share = (F.sum("label") + _PRIOR_LABELS * overall) / (
        count("*") + _PRIOR_LABELS
    )
    labelled = (
        _with_url_parts(known)
        .groupBy("suffix")
        .agg((blocked_share - overall).alias("suffix_excess"))
    )

    hosts = _with_url_parts(pages.select("url")).groupBy("suffix", "host").count()
    crawled = hosts.groupBy("suffix").agg(
        F.sum("count").alias("suffix_urls"), count("*").alias("suffix_hosts")
    )
    suffixes = broadcast_if_small(
        materialize(crawled.join(labelled, "suffix", "full"), "url-suffixes")
    )

    sample = known.orderBy(xxhash64("url"), "url").limit(max_rows)
    return UrlModel(
        suffixes,
        fit_trees(_with_features(_with_url_parts(sample), suffixes), trees, depth),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row by itself.

    The longest rule that fits gives the verdict, and of equally long ones the first listed. Without one, ``rule`` is
    null and the URL is blocked if the model's ``block_score`` reaches ``threshold``. The host is all that lies between
    the first ``://`` and the path, with A to Z in lower case. If the URL is null or has no ``://``, both are empty.
    """
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    learned = array(
        lit(None), when(col("tree_score") >= threshold, "block").otherwise("allow")
    )
    scored = with_tree_score(
        _with_features(_with_url_parts(pages.select("page_id", "url")), model.suffixes),
        model.trees,
    )
    return scored.withColumn("ruling", coalesce(*fitting, learned)).selectExpr(
        "page_id",
        "host",
        "path",
        "ruling[0] as rule",
        "ruling[1] as verdict",
        "tree_score as block_score",
    )


def _with_url_parts(rows: DataFrame) -> DataFrame:
    """Add ``host, path, query`` and ``suffix``, a hash of the host's last label."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    lowered = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = rows.withColumns(
        {"url": url, "host": lowered, "path": path, "query": query}
    )
    return parts.withColumn("suffix", xxhash64(substring_index("host", ".", -1)))


def _with_features(parsed: DataFrame, suffixes: DataFrame) -> DataFrame:
    features = [
        *(length(part) for part in ("url", "host", "path", "query")),
        _count("path", "/"),
        _count("host", "."),
        _count("host", "-"),
        _count("url", "@%_~+!*"),
        *(
            _count(part, string.digits) / greatest(length(part), lit(1))
            for part in ("url", "host")
        ),
        *(_entropy(part) for part in ("url", "host")),
        regexp_count("query", lit("[^&]+")),
        length(substring_index("host", ".", -1)),
        *(
            zeroifnull(name)
            for name in ("suffix_urls", "suffix_hosts", "suffix_excess")
        ),
    ]
    joined = parsed.join(suffixes, "suffix", "left")
    return joined.select(
        *parsed.columns, array(*features).cast("array<double>").alias("features")
    )


def _count(text: str, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _entropy(text: str) -> Column:
    """Bits per character, 0 for an empty text. All beyond ASCII count as one character, which bounds the work."""
    folded = regexp_replace(text, r"[^\x00-\x7F]", "?")

    def add(bits: Column, character: Column) -> Column:
        share = 1 - try_divide(length(replace(folded, character)), length(text))
        return bits - zeroifnull(share * log2(share))

    return aggregate(array_distinct(split(folded, "")), lit(0.0), add)
