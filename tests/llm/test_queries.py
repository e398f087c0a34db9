"""Check the digests that queries return for the smallest sample against brute-force references."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tests.llm.corpus import sort_rows
from tests.llm.test_jaccard_join import brute_force_jaccard_join, smallest_id
from tests.llm.test_quality import reference_statistics
from tests.llm.test_repeats import expected_bytes, expected_words


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


def digest(content):
    return sha256(content).hexdigest()


def test_substring_dedup(spark, folder, docs):
    assert sort_rows(queries.substring_dedup(spark, folder).collect()) == sort_rows(
        (*counts, digest(" ".join(kept_words).encode()))
        for *counts, _, kept_words in expected_words(docs)
    )


def test_suffix_array_dedup(spark, folder, docs):
    assert sort_rows(queries.suffix_array_dedup(spark, folder).collect()) == sort_rows(
        (*counts, len(spans), digest(bytes(kept_bytes)))
        for *counts, spans, kept_bytes in expected_bytes(docs)
    )


def test_jaccard_components(spark, folder, docs):
    assert sort_rows(queries.jaccard_components(spark, folder).collect()) == sort_rows(
        (row.doc_id, len(shingles), smallest_id(docs, members), degree)
        for row, (shingles, degree, members) in zip(
            docs, brute_force_jaccard_join(docs, 4, 0.85)
        )
    )


def test_bpe_round_trip(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    encoded = [
        tokenizer.encode(row.text or "", add_special_tokens=False).ids for row in docs
    ]
    assert sort_rows(queries.bpe_round_trip(spark, folder).collect()) == sort_rows(
        (
            row.doc_id,
            len(ids),
            digest(np.array(ids, "<u4")),
            digest(tokenizer.decode(ids).encode()),
        )
        for row, ids in zip(docs, encoded)
    )


def test_quality_verdicts(spark, folder, docs):
    actual = queries.quality_verdicts(spark, folder).collect()
    expected = [(row.doc_id, *reference_statistics(row.text)) for row in docs]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in actual)
