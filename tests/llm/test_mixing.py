"""Test that expected token counts meet the mixture targets using only DataFrame expressions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    fit_domain_classifier,
    compute_sampling_rates,
    resample,
)
from tests.llm.corpus import generate_text, split_words
from tests.support import LARGE_INPUT_CONF, configured

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
LABELLED_SCHEMA = "text string, domain string"
# Vocabularies for two synthetic domains.
SYLLABLES = {"law": ("ta", "ro", "mi"), "sport": ("ex", "ul", "ib")}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 80, SYLLABLES[domain]), domain)
        for domain in [*SYLLABLES] * 20
    ]
    return fit_domain_classifier(
        spark.createDataFrame([*rows, (None, "law"), ("ta", None)], LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    domains = rng.choices([*SYLLABLES], [4, 1], k=600)
    texts = [
        generate_text(rng, rng.randint(5, 60), SYLLABLES[domain]) for domain in domains
    ]
    rows = [(doc_id, text, rng.choice("aaabc")) for doc_id, text in enumerate(texts)]
    rows += [
        (-1, " ta\tex\n" * 2000, "a"),
        (-2, None, "a"),
        (None, "", None),
        (None, "ta", None),
    ]
    return spark.createDataFrame(rows + rows[:30], SOURCE_DOCS_SCHEMA)


def expected_tokens(rows):
    totals = Counter()
    for row in rows:
        for name, share in {**row.posteriors, row.source: 1}.items():
            totals[name] += row.n_tokens * row.rate * share
    return totals


def test_domains_and_sources_meet_token_targets(docs, classifier):
    weights = {"law": 1, "sport": 1, "absent": 5}, {"a": 2, "b": 1, "c": 1}
    rates_df = compute_sampling_rates(docs, classifier, *weights, token_budget=20_000)
    rows = rates_df.collect()
    target_tokens = {
        "law": 10_000,
        "sport": 10_000,
        "a": 10_000,
        "b": 5000,
        "c": 5000,
        None: 0,
    }
    assert expected_tokens(rows) == pytest.approx(target_tokens, abs=25)
    assert len(rows) == docs.count()
    assert all(row.n_tokens == len(split_words(row.text)) for row in rows)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert resample(rates_df).count() == pytest.approx(
        sum(row.rate for row in rows), rel=0.08
    )

    law_posteriors = {row.doc_id: row.posteriors["law"] for row in rows}
    assert 0.2 < law_posteriors[-1] < 0.8 and law_posteriors[-2] == 0.5
    plan = rates_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_default_targets_scale_with_sqrt_of_input_shares(docs, classifier):
    rows = compute_sampling_rates(
        docs.filter("source IS NOT NULL"), classifier
    ).collect()
    totals = expected_tokens(rows)
    input_tokens = Counter()
    for row in rows:
        input_tokens[row.source] += row.n_tokens
    assert totals["a"] / totals["b"] == pytest.approx(
        (input_tokens["a"] / input_tokens["b"]) ** 0.5, rel=0.01
    )
    assert totals["law"] + totals["sport"] == pytest.approx(
        input_tokens.total(), rel=0.01
    )


@pytest.mark.parametrize("conf", [{}, LARGE_INPUT_CONF], ids=["small", "as_if_large"])
def test_high_cardinality_sources_meet_individual_targets(spark, conf):
    sizes = {f"site {i}": 4 + i % 9 for i in range(1500)} | {None: 5, "": 9}
    rows = [(n, "ta " * size, source) for n, (source, size) in enumerate(sizes.items())]
    rows += [(-n, "ta", "hot") for n in range(1, 751)]
    empty_classifier = fit_domain_classifier(spark.createDataFrame([], LABELLED_SCHEMA))
    with configured(spark, conf):
        rates_df = compute_sampling_rates(
            spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA), empty_classifier
        )
        totals = dict(
            rates_df.groupBy("source").agg(F.expr("sum(n_tokens * rate)")).collect()
        )
    sizes["hot"] = 750
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    assert totals == pytest.approx(
        {s: scale * size**0.5 for s, size in sizes.items()}, rel=0.01
    )


def test_warns_on_infeasible_targets(docs, classifier, caplog):
    rows = compute_sampling_rates(
        docs, classifier, token_budget=10**7, max_rate=2
    ).collect()
    assert {row.rate for row in rows} == {2} and "misses a target" in caplog.text


def test_handles_conflicting_columns_missing_labels_and_empty_input(spark):
    empty_classifier = fit_domain_classifier(spark.createDataFrame([], LABELLED_SCHEMA))
    schema = (
        f"{SOURCE_DOCS_SCHEMA}, rate string, id string, identity string, result string"
    )
    docs = spark.createDataFrame([(1, "a b", "s", "old", "x", "y", "z")], schema)
    assert tuple(compute_sampling_rates(docs, empty_classifier).first()) == (
        1,
        "a b",
        "s",
        1,
        "x",
        "y",
        "z",
        2,
        {"": 1},
        1,
    )
    assert (
        compute_sampling_rates(
            spark.createDataFrame([], SOURCE_DOCS_SCHEMA), empty_classifier
        ).collect()
        == []
    )
