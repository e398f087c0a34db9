"""Queries that run each operator on a full table in an input directory, with production parameters.

For operators that rewrite text, the query returns SHA-256 digests of the output, which is enough to
compare two runs without storing another copy of the corpus.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, chat, urls
from tallyhouse.llm.columns import batched_udf
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.language import fit_language_model, identify_language
from tallyhouse.llm.mixing import fit_domain_classifier, compute_sampling_rates
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.substring_dedup import remove_repeated_words
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.narrowing import broadcast_if_small, estimate_broadcast_size

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)

_ROUND_TRIP_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors = read_table(spark, input_dir, "embeddings")
    neighbours = nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return neighbours.sortWithinPartitions("query_id", "rank")


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and output digest."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(docs, window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and digests."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, window=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer.load()
    ids = F.col("token_ids")
    return bpe.encode(read_table(spark, input_dir, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        batched_udf(_digest_ids, "string")(ids).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, tokenizer), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the quality model."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, input_dir, "labels"))
    return score_quality(docs, model).drop("text")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-document sampling rates that downweight dominant languages and sources."""
    docs = read_table(spark, input_dir, "documents")
    classifier = fit_domain_classifier(
        docs.select("text", F.col("lang").alias("domain"))
    )
    rates = compute_sampling_rates(docs, classifier)
    return rates.select("doc_id", "source", "n_tokens", "posteriors", "rate", "copies")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, then parse back and digest their turns and the text in their loss spans.

    Single-part conversations are parsed in the partition that formatted them. Only multi-part
    conversations are shuffled again.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    overflow_turns = turns.filter(
        f"(turn BETWEEN 0 AND {chat.TURNS_PER_PART - 1}) IS NOT TRUE"
    )
    ids = overflow_turns.select(F.col("conv_id").alias("long_id")).distinct()
    materialized = materialize(ids, size=estimate_broadcast_size(ids))
    tokenizer = bpe.BytePairTokenizer.load()
    long_ids = broadcast_if_small(materialized.rows, materialized.measures["size"])

    def format_subset(join_type: str) -> DataFrame:
        subset = turns.join(long_ids, F.expr("conv_id <=> long_id"), join_type)
        return chat.format_conversations(subset, tokenizer)

    digests = format_subset("anti").mapInArrow(
        _digest_conversations, _ROUND_TRIP_SCHEMA
    )
    if not materialized.row_count:
        return digests
    repartitioned = format_subset("semi").repartition("conv_id")
    sorted_windows = repartitioned.sortWithinPartitions("conv_id", "part", "window")
    return digests.union(
        sorted_windows.mapInArrow(_digest_conversations, _ROUND_TRIP_SCHEMA)
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a URL classifier."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    classified = urls.filter_urls(
        pages, urls.fit_url_model(urls.label_by_host_words(pages)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component and edges (Jaccard >= 0.85 on 4-word shingles)."""
    return jaccard_join(
        read_table(spark, input_dir, "documents"), words=4, threshold=0.85
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of documents and holding out the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, input_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "bits_per_byte"
    )


def _digest_ids(column: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each id list, encoded as little-endian 32-bit integers."""
    ids = column.flatten().to_numpy().astype("<u4")
    offsets = column.offsets.to_numpy()
    bounds = pairwise(offsets - offsets[0])
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds]
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Digest each conversation one window at a time. Its windows must be contiguous and sorted."""
    windows = (window for batch in batches for window in batch.to_pylist())
    digests = (
        (conv_id, _digest_windows(group))
        for conv_id, group in groupby(windows, itemgetter("conv_id"))
    )
    while rows := dict(islice(digests, 1000)):
        batch = pa.RecordBatch.from_pylist(list(rows.values()))
        yield batch.add_column(0, "conv_id", pa.array(list(rows), pa.int64()))


def _digest_windows(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in chat.parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = chat.unescape_special_tokens(
                window["text"][span["start"] : span["end"]]
            )
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
    }
