"""Deduplication and per-key aggregation. Each operator reduces rows on the map side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_set, count, size, sort_array, when

from portledger.operators.keys import (
    aggregate_by,
    match_column_names,
    with_match_columns,
)

SortOrder = Sequence[Column | str]


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Like ``top_n_per_key``, but keep the match columns so that a join on them needs no extra shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*match_column_names(keys)).orderBy(*order_by)
    )
    return (
        with_match_columns(df, keys)
        .withColumn("place", row_number)
        .filter(f"place <= {n}")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit on the map side (up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so even
    a skewed key covering a third of the table shuffles only ``n`` rows per input partition.
    """
    return rank_within_key(df, keys, order_by, n).drop(*match_column_names(keys))


def one_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row by ``order_by``. Null is treated as a regular key value."""
    return rank_within_key(df, keys, order_by, 1).drop(
        "place", *match_column_names(keys)
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, lower-cased, with their ``row_count`` and any extra aggregates."""
    return aggregate_by(df, keys, count("*").alias("row_count"), *aggregates).filter(
        "row_count > 1"
    )


def to_sorted_csv(values: Column) -> Column:
    """Sort a string array in byte order and join it with commas. Return null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), ","))


def concat_distinct(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per lower-cased key, with its ``row_count`` and each column's distinct values as sorted CSV.

    Lists are never truncated. Duplicates are removed before the shuffle, so a task's memory use per key is bounded
    by the size of the output list.
    """
    csv_columns = [to_sorted_csv(collect_set(name)).alias(name) for name in columns]
    return aggregate_by(df, keys, count("*").alias("row_count"), *csv_columns)
