"""Detect orphaned foreign keys using SQL ``NOT IN`` semantics.

A null key is an unknown value. A null parent key could match any child, so if one exists, no row is a definite
orphan. If the parent table is empty, every row is an orphan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from portledger.operators.joins import mark_referenced


def flag_orphans(
    df: DataFrame, parents: DataFrame, key: str, parent_key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: true for an orphan, false for a row with a parent, and null if null keys make it unknown."""
    has_null_parent = parents.agg(bool_or(isnull(parent_key))).scalar()
    is_orphan = (
        when(col(flag_column), False)
        .when(has_null_parent.isNull(), True)
        .when(isnotnull(key) & ~has_null_parent, True)
    )
    return mark_referenced(df, parents, {key: parent_key}, flag_column).withColumn(
        flag_column, is_orphan
    )


def find_orphans(
    df: DataFrame, parents: DataFrame, key: str, parent_key: str
) -> DataFrame:
    """Return the rows that definitely have no parent."""
    return (
        flag_orphans(df, parents, key, parent_key, "_orphan")
        .filter("_orphan")
        .drop("_orphan")
    )


def count_orphan_keys(
    df: DataFrame, parents: DataFrame, key: str, parent_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return referential integrity counts for one foreign key, grouped by the ``by`` columns that both tables share.

    ``orphan_rows`` and ``orphan_keys`` count non-null keys with no parent. ``certain_keys`` equals ``orphan_keys``,
    or 0 if any parent key is null. Both tables are unioned and counted per key in one aggregation to avoid join skew.
    """
    all_keys = df.select(
        *by, lower(key).alias("key"), lit(True).alias("is_child")
    ).unionByName(
        parents.select(
            *by, lower(parent_key).alias("key"), lit(False).alias("is_child")
        )
    )
    per_key = all_keys.groupBy(*by, "key").agg(
        count_if("is_child").alias("children"), bool_and("is_child").alias("no_parent")
    )
    is_null_key = isnull("key")
    child_count = col("children")
    is_orphan = ~is_null_key & col("no_parent")
    null_parent_count = count_if(is_null_key & ~col("no_parent"))
    totals = per_key.groupBy(*by).agg(
        F.sum(child_count).alias("child_rows"),
        F.sum(when(is_null_key, child_count)).alias("null_rows"),
        F.sum(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        when(null_parent_count == 0, count_if(is_orphan)).alias("certain_keys"),
    )
    return totals.fillna(0, ["child_rows", "null_rows", "orphan_rows", "certain_keys"])
