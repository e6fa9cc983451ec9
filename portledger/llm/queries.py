"""Queries that run each corpus operator with its production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). One third of the documents are held out from classifier training, so they
can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, xxhash64

from portledger.llm.byte_bpe import ID_TYPE, Vocabulary, encode_and_decode
from portledger.llm.documents import sha256, utf8_bytes, word_count
from portledger.llm.embedding_dedup import find_similar_vectors
from portledger.llm.exact_dedup import find_exact_duplicates
from portledger.llm.language import fit_language_model, identify_languages
from portledger.llm.mixing import mix_sources, round_robin_weights, sampled_token_count
from portledger.llm.pieces import resolve_tokenizer_path
from portledger.llm.quality import fit_quality_model, score_quality, with_statistics
from portledger.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    with_extra_shard,
)
from portledger.llm.simhash import find_near_duplicates
from portledger.llm.token_counts import count_tokens
from portledger.llm.toxicity import fit_toxicity_model, score_toxicity
from portledger.sources.scratch import save

SHARD_LAYOUT = build_uniform_layout(regions=2, racks_per_region=2, shards_per_rack=4)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SIMILARITY_THRESHOLD = 0.93
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows that are not held out, including those with a null id."""
    return df.filter(~_is_held_out())


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        _is_held_out(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and digests for validating stored ids against a text."""
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    summary_columns = {
        "n_tokens": (length("token_ids") / ID_TYPE.itemsize).cast("long"),
        "ids_sha256": sha256("token_ids"),
        "decoded_sha256": sha256("decoded"),
    }
    return (
        encode_and_decode(docs, vocabulary)
        .withColumns(summary_columns)
        .drop("text", "decoded")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, and its shard after adding a 17th. Sharded by id only."""
    size = (length(utf8_bytes("text")).cast("long") + 1).alias("size")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", size, crc32(utf8_bytes("text")).alias("text_crc32")
    )
    sharded = assign_shards(
        docs.withColumn("law", lit("key")),
        SHARD_LAYOUT,
        "doc_id",
        ["size", "text_crc32"],
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), with_extra_shard(SHARD_LAYOUT))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity_model(
        docs, filter_training_rows(read_corpus_table(spark, data_dir, "labels"))
    )
    return _predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's prose quality score and predicted label."""
    features = save(
        with_statistics(read_corpus_table(spark, data_dir)).select(
            "doc_id", "statistics"
        )
    )
    model = fit_quality_model(
        features, filter_training_rows(read_corpus_table(spark, data_dir, "labels"))
    )
    return _predictions(score_quality(features, model), QUALITY_THRESHOLD)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_with_digests(docs, tokenizer_dir).drop("token_ids")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near-duplicates with the same label, and its duplicate group."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        SIMILARITY_THRESHOLD,
        label_column="label",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counted = count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counted.select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        over_limit,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix of at most three epochs."""
    text_stats = [
        word_count("text").alias("words"),
        xxhash64("text").alias("text_hash"),
    ]
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", *text_stats)
    mixed = mix_sources(
        docs,
        col("words"),
        round_robin_weights(SOURCE_WEIGHTS),
        tell_apart_by=["doc_id", "text_hash"],
    )
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        sampled_token_count().alias("taken"),
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id", "kept"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and the fraction of its words in that language."""
    docs = read_corpus_table(spark, data_dir)
    identified = identify_languages(
        docs, fit_language_model(filter_training_rows(docs))
    )
    return identified.select(
        "doc_id",
        _is_held_out(),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )
