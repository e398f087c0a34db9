"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tests.llm.corpus import (
    DOCS_SCHEMA,
    sort_rows,
    generate_text,
    generate_repetitive_corpus,
)

FRAGMENTS = [
    *" \n\t\xa0 \x85\x1c'stdmaé語1²-!😀\0",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.BytePairTokenizer.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_whitespace_contractions_and_special_tokens_match_library(
    tokenizer, library, texts
):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_unicode_character_classes_match_library(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i::500])
        for i in range(500)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_edge_case_and_long_texts_match_library_and_round_trip(
    spark, tokenizer, library
):
    rng = random.Random(0)
    rows = generate_repetitive_corpus(seed=0) + [
        (1, generate_text(rng, 200_000)),
        (2, "=" * 100_001),
    ]
    rows.append((3, generate_text(rng, 3000).replace(" ", "")))
    encoded_df = bpe.encode(spark.createDataFrame(rows, DOCS_SCHEMA), tokenizer)
    result_df = encoded_df.select(
        "doc_id", "token_ids", "n_tokens", bpe.decode("token_ids", tokenizer)
    )
    texts = [text or "" for _, text in rows]
    expected = zip(rows, encode_with_library(library, texts), texts)
    assert sort_rows(result_df.collect()) == sort_rows(
        (row[0], ids, len(ids), text) for row, ids, text in expected
    )


@pytest.mark.parametrize(
    "alphabet", ["abcdefghijklmnopqrstuvwxyz", "aeo", "-=_.*#", "ÃÂ語本"]
)
def test_words_exceeding_max_token_length_match_library(tokenizer, library, alphabet):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(alphabet) * rng.choice(run_lengths) for _ in range(num_runs))
        for run_lengths, num_runs in (
            ([1], 30_000),
            ([1, 1, 2, 3], 9000),
            ([1, 1, 2, 65, 257, 700], 300),
        )
    ]
    assert tokenizer.reach < 200
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(300) for _ in range(30)] + [50256, 70000] for _ in range(40)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(bpe.decode(F.col("ids"), tokenizer)).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_overwrites_conflicting_columns_and_handles_empty_input(spark, tokenizer):
    docs = spark.createDataFrame(
        [("a", "old", None)], "text string, token_ids string, n_tokens int"
    )
    assert sort_rows(bpe.encode(docs, tokenizer).collect()) == [("a", [64], 1)]
    assert bpe.encode(docs.limit(0), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.load(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
