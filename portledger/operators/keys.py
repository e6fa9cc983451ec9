"""Grouping and join keys. String keys always compare case-insensitively, and rows keep their original casing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_column_names(keys: Sequence[str]) -> list[str]:
    """Return the names of the columns that ``with_match_columns`` adds: a hash, followed by one column per key."""
    return ["_match_hash", *[f"_match_{i}" for i in range(len(keys))]]


def with_match_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add normalised copies of the key columns, with strings lower-cased, and a hash of all of them.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie. Most inventory names
    share a prefix, so putting a hash first makes the sorts for windows and joins several times cheaper.
    """
    dtypes = dict(df.dtypes)
    exprs = [
        f"lower(`{name}`)" if dtypes[name] == "string" else f"`{name}`" for name in keys
    ]
    exprs = [f"xxhash64({', '.join(exprs)})", *exprs]
    return df.selectExpr(
        "*",
        *[f"{expr} AS {name}" for expr, name in zip(exprs, match_column_names(keys))],
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by ``keys``, which are returned lower-cased. Null is treated as a regular key value."""
    grouped = (
        with_match_columns(df, keys)
        .groupBy(match_column_names(keys))
        .agg(*aggregates)
        .drop("_match_hash")
    )
    return grouped.toDF(*keys, *grouped.columns[len(keys) :])


def length_prefixed_key(columns: Sequence[str]) -> Column:
    """Build a composite key from string columns, null if any of them is null. Length prefixes prevent collisions."""
    return F.expr(
        " || ".join(
            f"string(octet_length(lower({name}))) || ':' || lower({name})"
            for name in columns
        )
    )
