"""Check URL rules against hand-written cases and models against plain Python. URLs are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import urls
from tallyhouse.llm.queries import URL_RULES
from tests.llm.corpus import generate_text

EXAMPLES_SCHEMA = "url string, rejected boolean"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        rejected = rng.random() < 0.2
        name = (
            generate_text(rng, 2, ("win", "4u", "xx", "cash"))
            if rejected
            else generate_text(rng, 2)
        )
        yield f"http://{name.replace(' ', '-')}.test/{rng.randrange(999)}", rejected


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [(None, True), ("no scheme", True), ("http://unlabelled.test", None)]
    return spark.createDataFrame(
        [*generate_labelled_urls(0, 1500), *edge_cases], EXAMPLES_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return urls.fit_url_model(labelled, order=3)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.com/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/#x": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/http://b.com/": ("net", "/fr/http://b.com/", "net/fr/", "block"),
        "http://a.com?x=/en/": ("a.com", "", None, "allow"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in [*cases] * 2], "url string, host int, x int"
    )
    untrained_model = urls.fit_url_model(spark.createDataFrame([], EXAMPLES_SCHEMA))
    actual = urls.filter_urls(pages, untrained_model, URL_RULES).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        *cases.values()
    ] * 2
    assert urls.filter_urls(pages.limit(0), untrained_model).collect() == []


def test_log_ratios_match_reference_witten_bell_models(labelled, model):
    url_without_scheme = F.substring_index("url", "://", -1)
    train_df = labelled.filter(
        F.col("url").contains("://")
        & (F.pmod(F.xxhash64(url_without_scheme), F.lit(5)) > 0)
    )

    def iter_byte_contexts(url):
        padded = b"\xff" * 3 + url.encode() + b"\xff"
        for pos in range(3, len(padded)):
            yield padded[pos], [padded[pos - size : pos] for size in range(4)]

    next_byte_counts = defaultdict(Counter)
    for url, rejected in train_df.select(url_without_scheme, "rejected").collect():
        for byte, contexts in iter_byte_contexts(url):
            for context in contexts:
                next_byte_counts[rejected, context][byte] += 1

    def compute_mean_log_prob(url, rejected):
        log_probs = []
        for byte, contexts in iter_byte_contexts(url):
            prob = 1 / 256
            for counts in filter(
                None, (next_byte_counts[rejected, context] for context in contexts)
            ):
                prob = (counts[byte] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            log_probs.append(log(prob))
        return np.mean(log_probs)

    test_urls = ["win-cash.test/1", "taro.test/", "語?", "ta" * 5000]
    expected = [
        compute_mean_log_prob(url, True) - compute_mean_log_prob(url, False)
        for url in test_urls
    ]
    assert model.log_ratios(pa.array(test_urls)) == pytest.approx(expected)


def test_pruned_model_classifies_unseen_urls_accurately(spark, labelled):
    pruned_model = urls.fit_url_model(labelled, max_grams=800)
    rows = [
        *generate_labelled_urls(1, 500),
        (None, False),
        ("http://" + "win" * 100_000, True),
    ]
    predictions = urls.filter_urls(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), pruned_model
    ).collect()
    assert 400 < len(pruned_model.grams) <= 801
    assert (
        np.mean([(row.verdict == "block") == row.rejected for row in predictions])
        >= 0.98
    )
    assert np.mean(
        [row.block_probability - row.rejected for row in predictions]
    ) == pytest.approx(0, abs=0.03)
    assert [row.verdict for row in predictions[-2:]] == ["allow", "block"]


@pytest.mark.parametrize(("order", "max_grams"), [(5, 800), (6, 0), (0, 1)])
def test_in_memory_ngram_limit_does_not_change_predictions(
    spark, labelled, order, max_grams
):
    edge_cases = [None, "no scheme", "http://語?", "http://" + "win-4u.test/7" * 5000]
    test_urls = [
        url for seed in (0, 1) for url, _ in generate_labelled_urls(seed, 100)
    ] + edge_cases
    pages = spark.createDataFrame([*enumerate(test_urls * 2)], "id int, url string")
    in_memory_model, split_model = (
        urls.fit_url_model(labelled, order, limit) for limit in (10**6, max_grams)
    )
    expected, actual = (
        urls.filter_urls(pages, url_model, URL_RULES).toArrow().to_pydict()
        for url_model in (in_memory_model, split_model)
    )
    assert len(split_model.grams) <= max_grams + 1 < len(in_memory_model.grams)
    expected["block_probability"] = pytest.approx(
        expected["block_probability"], rel=1e-9
    )
    assert actual == expected
    assert urls.filter_urls(pages.limit(0), split_model).collect() == []
    with pytest.raises(ValueError, match="filter_urls"):
        split_model.log_ratios(pa.array(["taro.test/"]))


def test_weak_labels_require_whole_word_match_in_host(spark):
    cases = {
        "http://my-CASINO.test": True,
        "http://roads.test/casino": False,
        None: False,
    }
    pages = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.label_by_host_words(pages).collect()) == cases
