"""Case-insensitive equi-joins in which null keys never match.

``on`` maps left-side columns to right-side columns. The right side's join keys are dropped from the result.

No broadcast is forced: Spark broadcasts a side only if it is below the size threshold. Otherwise, the side that
may have duplicate keys is first reduced to one row per key, and both sides enter the join directly from a shuffle.
Adaptive query execution needs this plan shape to split a skewed partition across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from portledger.operators.dedup import (
    SortOrder,
    concat_distinct,
    find_duplicate_keys,
    one_per_key,
)
from portledger.operators.keys import (
    aggregate_by,
    match_column_names,
    with_match_columns,
)

JoinKeys = Mapping[str, str] | Sequence[str]


def _to_key_mapping(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _distinct_keys(rows: DataFrame, on: JoinKeys) -> DataFrame:
    return aggregate_by(
        rows, list(_to_key_mapping(on).values()), lit(True).alias("_found")
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that is much larger than Spark would estimate from its source files.

    This applies to a narrow projection of nearly every row of a wide feed, and to rows that have been fanned out.
    """
    return rows.hint("merge")


def join_on(rows: DataFrame, other: DataFrame, on: JoinKeys, how: str) -> DataFrame:
    """Join on normalised keys; the other joins here build on this. A list in ``on`` names columns on both sides."""
    left_keys, right_keys = zip(*_to_key_mapping(on).items())
    match_columns = match_column_names(left_keys)
    other = with_match_columns(other, right_keys).drop(*right_keys)
    return (
        with_match_columns(rows, left_keys)
        .join(other, match_columns, how)
        .drop(*match_columns)
    )


def join_required(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner join with ``other``, dropping unmatched rows."""
    return join_on(rows, other, on, "inner")


def join_dimension(rows: DataFrame, dimension: DataFrame, on: JoinKeys) -> DataFrame:
    """Left join a dimension table. Unmatched rows get nulls, and duplicate keys in ``dimension`` fan out rows."""
    return join_on(rows, dimension, on, "left")


def join_aggregated(
    rows: DataFrame, children: DataFrame, on: JoinKeys, columns: Sequence[str]
) -> DataFrame:
    """For each of ``columns``, add a comma-separated list of the distinct values in the matching child rows."""
    aggregated = concat_distinct(
        children, list(_to_key_mapping(on).values()), columns
    ).drop("row_count")
    return join_dimension(rows, aggregated, on)


def join_first_match(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, order_by: SortOrder
) -> DataFrame:
    """Left join the first matching row of ``lookup`` by ``order_by``, so that rows never fan out."""
    return join_dimension(
        rows, one_per_key(lookup, list(_to_key_mapping(on).values()), order_by), on
    )


def keep_referenced(rows: DataFrame, parents: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``parents`` (semi join)."""
    return join_on(rows, _distinct_keys(parents, on), on, "left_semi")


def drop_referenced(rows: DataFrame, parents: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in ``parents`` (anti join), including rows with a null key."""
    return join_on(rows, _distinct_keys(parents, on), on, "left_anti")


def mark_referenced(
    rows: DataFrame, parents: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether the row's key exists in ``parents``."""
    joined = join_dimension(rows, _distinct_keys(parents, on), on)
    return joined.selectExpr(
        "* EXCEPT (_found)", f"_found IS NOT NULL AS {flag_column}"
    )


def drop_ambiguous_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop all rows with a duplicate key, since there is no way to tell which is correct. Null keys are kept."""
    return join_on(rows, find_duplicate_keys(rows, keys), keys, "left_anti")
