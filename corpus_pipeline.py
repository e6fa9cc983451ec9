"""Build a tokenized training mix from raw documents: language ID, exact and near deduplication, mixing, encoding.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared folder and read
back, so losing an executor only reruns tasks of the current stage. All stages but the last preserve their input
columns, regardless of their names, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.llm.documents import word_count
from portledger.llm.exact_dedup import drop_exact_duplicates
from portledger.llm.language import fit_language_model, filter_by_language_confidence
from portledger.llm.mixing import sample_mixed_documents, round_robin_weights
from portledger.llm.queries import (
    SOURCE_WEIGHTS,
    encode_with_digests,
    filter_training_rows,
    read_corpus_table,
)
from portledger.llm.simhash import drop_near_duplicates
from portledger.sources.scratch import save, create_scratch_folder, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match any language in the corpus.

    Code-switched texts are kept. If no document has a language label, only null and letterless texts are dropped.
    """
    return filter_by_language_confidence(
        docs, fit_language_model(filter_training_rows(docs))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, gets its target share of the words.

    Each document appears zero to three times. Texts are never truncated, and those without words are dropped.
    """
    weights = round_robin_weights(SOURCE_WEIGHTS)
    return sample_mixed_documents(
        docs, word_count("text"), weights, tell_apart_by=["doc_id", "text"]
    )


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count and round-trip digests. Null text yields no ids."""
    return encode_with_digests(docs.select("doc_id", "source", "text"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the last stage's output is kept on disk."""
    docs = read_corpus_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), output)
        if previous_output:
            previous_output.discard()
        previous_output = output
    return docs
