"""Test that each pipeline stage handles its injected bad records and preserves clean documents."""

import random
from collections import Counter

import corpus_pipeline
from tallyhouse.operators.materialize import materialize
from tests.llm.corpus import apply_random_edits, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_records(spark):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    passage = generate_text(rng, 60)
    injected_texts = {
        100: None,
        101: "",
        102: "1234 5678",
        103: "это совсем другой алфавит",
        110: clean_texts[1],
        111: apply_random_edits(rng, clean_texts[2], 1),
        120: f"{generate_text(rng, 70)}. {passage}",
        121: f"{generate_text(rng, 70)}, {passage}",
        122: passage,
        None: generate_text(rng, 30_000),
    }
    sources = ["a", "a", "b", None]
    unlabelled_ids = (7, 103)
    rows = [
        (
            doc_id,
            text,
            None if doc_id in unlabelled_ids else "xx",
            rng.choice(sources),
            0,
            "mine",
            5,
        )
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    docs = spark.createDataFrame(
        rows + rows[:1], f"{DOCUMENTS_SCHEMA}, score string, copies int"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, "")).rows
        )
    assert all(result.schema == docs.schema for result in results[:-1])
    lang_filtered, doc_deduped, substring_deduped, resampled, encoded = (
        result.collect() for result in results
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(lang_filtered) == Counter(
        [*clean_texts, 0, 110, 111, 120, 121, 122, None]
    )
    assert count_ids(doc_deduped) == Counter([*clean_texts, 120, 121, 122, None])
    retained_texts = {
        120: injected_texts[120],
        121: injected_texts[121].removesuffix(f" {passage}"),
        None: injected_texts[None],
    }
    assert {
        row.doc_id: row.text for row in substring_deduped
    } == clean_texts | retained_texts
    assert {
        (row.lang, row.n_chars - len(row.text), row.score, row.copies)
        for row in substring_deduped
    } == {("xx", 0, "mine", 5)}
    assert set(resampled) <= set(substring_deduped) and count_ids(
        resampled
    ) != count_ids(substring_deduped)
    assert count_ids(encoded) == count_ids(resampled)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
