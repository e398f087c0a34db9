"""From raw documents to token ids, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input directory. Every
stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.columns import quoted_col
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language import UNDETERMINED, fit_language_model, identify_language
from tallyhouse.llm.mixing import (
    fit_domain_classifier,
    compute_sampling_rates,
    resample,
)
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.operators.materialize import materialize, temporary_steps
from tallyhouse.session import build_session

# Below this score, phrases average under 1.5 bytes, indicating a script not seen in training.
MIN_LANGUAGE_SCORE = 1 / 3

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with no identifiable language.

    Drops texts that are null, contain no letters or use an unknown script. If no document is
    labeled, all are dropped. Duplicate rows get the same prediction.
    """
    predictions_df = identify_language(
        _pack_extra_columns(docs), fit_language_model(docs)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_extra_columns(
        predictions_df.filter(is_known).withColumn("lang", F.col("lang_pred")), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their 5-word shingles, keeping the lowest id per group.

    Duplicate rows are also deduplicated. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a document with a lower id.

    Drops texts left with no words and recomputes ``n_chars``. Rows with the same id are not
    deduplicated against each other.
    """
    deduped_df = remove_repeated_bytes(_pack_extra_columns(docs), window=50).filter(
        F.col("text").rlike(r"\S")
    )
    return _unpack_extra_columns(deduped_df, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight languages and sources by the square roots of their shares.

    The expected word count is unchanged. Upsampled copies keep the original document id.
    """
    classifier = fit_domain_classifier(
        docs.select("text", F.col("lang").alias("domain"))
    )
    return _unpack_extra_columns(
        resample(compute_sampling_rates(_pack_extra_columns(docs), classifier)), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original.

    Null texts produce no tokens. Input columns outside ``_DOCUMENT_COLUMNS`` are dropped.
    """
    tokenizer = bpe.BytePairTokenizer.load()
    return bpe.encode(docs.select(*_DOCUMENT_COLUMNS), tokenizer, verify=True).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result.

    Every stage returns an empty DataFrame for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_steps(spark) as materialize_step:
        for stage in intermediate_stages:
            docs = materialize_step(stage(spark, docs, sf_dir)).rows
        return materialize(final_stage(spark, docs, sf_dir)).rows


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input).write.parquet(options.output)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack extra columns into a struct so that operator outputs cannot overwrite them."""
    extra_cols = [
        quoted_col(name) for name in docs.columns if name not in _DOCUMENT_COLUMNS
    ]
    return docs.select(
        *_DOCUMENT_COLUMNS, F.struct("doc_id", *extra_cols).alias("others")
    )


def _unpack_extra_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    extras = F.col("others")
    return df.select(
        [
            c if c in _DOCUMENT_COLUMNS else extras[c].alias(c)
            for c in original_df.columns
        ]
    )


if __name__ == "__main__":
    main()
