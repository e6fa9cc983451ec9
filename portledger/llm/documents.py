"""Column expressions and transformations shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    row_number,
    sha2,
    struct,
    to_json,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_bytes(column_name: str) -> Column:
    """Cast a column to binary, treating null as empty bytes."""
    return coalesce(col(column_name).cast("binary"), lit(b""))


def sha256(column_name: str) -> Column:
    return sha2(utf8_bytes(column_name), 256)


def word_count(column_name: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column_name, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_binary_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids and labels other than 0 or 1. Conflicts resolve to 1."""
    df = labels.select(
        col(id_column).alias("doc_id"), col(label_column).try_cast("int").alias("label")
    )
    return (
        df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents marked as kept in ``decisions`` (``doc_id``, ``text_sha256``, ``kept``), with all columns.

    Rows with the same id and text are deduplicated, keeping the first when ordered by the remaining columns.
    """
    document_key = struct(
        col(id_column).alias("doc_id"), sha256(text_column).alias("text_sha256")
    )
    keyed_docs = docs.select(document_key.alias("document"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("document").orderBy(
        to_json(col("row").dropFields(text_column))
    )
    deduplicated_docs = keyed_docs.withColumn(
        "place", row_number().over(dedup_window)
    ).filter("place = 1")
    kept_keys = (
        decisions.filter("kept")
        .select(struct("doc_id", "text_sha256").alias("document"))
        .distinct()
    )
    return deduplicated_docs.join(kept_keys, "document", "left_semi").select("row.*")
