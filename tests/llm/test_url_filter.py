import random

import pytest

from quayside.llm.queries import URL_RULES
from quayside.llm.url_filter import Rule, classify_urls, seed_labels, train_url_model
from tests.llm.corpora import with_clashing_columns


def make_pages(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame(enumerate(urls), "page_id long, url string")
    )


def make_labelled_urls(rng, count):
    """Generate synthetic URLs, labelled 0 if benign and 1 if they look machine-generated."""

    def random_word():
        return "".join(rng.choices("aeiolnrst", k=rng.randint(3, 12)))

    def random_spam_url():
        variants = [
            f"{rng.getrandbits(60):x}.example/",
            f"{random_word()}.invalid/",
            f"{random_word()}.example/?a=1&b=2&c=3&d=4",
        ]
        return "https://" + rng.choice(variants)

    return [
        (
            (random_spam_url(), 1)
            if i % 3 == 0
            else (f"https://{random_word()}.example/{random_word()}", 0)
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        make_pages(spark, []),
        spark.createDataFrame([(None, 1), ("x", None)], "url string, label int"),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    expected = {
        "https://Example.ORG/es/x?q=/a#b": (
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/15": (
            "a.b.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
        "?to=http://ÉA.example.com/fr/://z": (
            "Éa.example.com",
            "/fr/://z",
            "com/fr/",
            "allow",
        ),
        "://#": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.net/"
        + "é" * 100_000: ("example.net", "/" + "é" * 100_000, None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = (
        classify_urls(make_pages(spark, [*expected] * 2), untrained, URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in classified] == [*expected.values()] * 2
    assert classify_urls(make_pages(spark, []), untrained).collect() == []


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark, rng):
    train_set = make_labelled_urls(random.Random(1), 600)
    test_set = make_labelled_urls(rng, 300)
    pages = make_pages(
        spark, [url for url, _ in test_set] + [None, "", "https://trusted.invalid/"]
    )
    model = train_url_model(
        pages, spark.createDataFrame(train_set, "url string, label int"), trees=4
    )
    classified = classify_urls(
        pages,
        model,
        [Rule("allow", "trusted.invalid"), Rule("block", "trusted.invalid")],
    )
    *verdicts, _, _, allowlisted = classified.orderBy("page_id").collect()
    assert (
        sum(
            (row.verdict == "block") == label
            for row, (_, label) in zip(verdicts, test_set, strict=True)
        )
        >= 294
    )
    assert allowlisted.verdict == "allow" and allowlisted.block_score > 0.5


def test_seed_labels_come_from_abuse_keywords_and_top_hosts(spark):
    urls = ["http://big.example/1", "http://big.example/casino"]
    urls += ["http://roads.example/", "http://a-casino7.example/", None]
    assert dict(seed_labels(make_pages(spark, urls), trusted_hosts=1).collect()) == {
        urls[0]: 0,
        urls[1]: 0,
        urls[3]: 1,
    }
