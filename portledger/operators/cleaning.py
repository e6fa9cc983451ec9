"""Row-level cleaning and filtering. All are narrow transformations, so Spark fuses a chain of them into one pass.

A condition applies only where it is true. Where it evaluates to null, the row is left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from portledger.functions.dates import retention_cutoff
from portledger.functions.text import null_if_empty, remove_substring, text_in


def select_and_rename(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping``, in order, and rename each to its mapped name."""
    return rows.select(*mapping).toDF(*mapping.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column | str | None]
) -> DataFrame:
    """Set columns to constants or expressions where ``condition`` is true. All expressions use the original values."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def blank_to_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null."""
    return rows.withColumns({name: null_if_empty(name) for name in columns})


def null_where(rows: DataFrame, columns: Sequence[str], condition: Column) -> DataFrame:
    """Set ``columns`` to null where ``condition`` is true."""
    return update_where(rows, condition, dict.fromkeys(columns))


def canonicalize(
    rows: DataFrame, columns: Sequence[str], aliases: Sequence[str], value: str | None
) -> DataFrame:
    """Replace each of ``aliases`` with ``value``."""
    return rows.withColumns(
        {
            name: when(text_in(name, aliases), value).otherwise(col(name))
            for name in columns
        }
    )


def sentinel_to_null(
    rows: DataFrame, columns: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Replace sentinel values for missing data with null."""
    return canonicalize(rows, columns, values, None)


def remove_text(rows: DataFrame, columns: Sequence[str], unwanted: str) -> DataFrame:
    """Remove every occurrence of the substring ``unwanted`` from ``columns``."""
    return rows.withColumns(
        {name: remove_substring(name, unwanted) for name in columns}
    )


def null_invalid(rows: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """Set values that do not match the regex ``pattern`` to null, keeping their rows."""
    return rows.withColumns(
        {name: when(col(name).rlike(pattern), col(name)) for name in columns}
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls with a default for each column."""
    return rows.fillna(dict(defaults))


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where ``condition`` is true. Unlike ``filter(~condition)``, this keeps those where it is null."""
    return rows.filter(~coalesce(condition, lit(False)))


def keep_allowed(rows: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop the rows where ``column`` has a value that is not in ``values``."""
    return delete_where(rows, ~text_in(column, values))


def drop_like(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop the rows that match a case-insensitive ``LIKE`` pattern."""
    return delete_where(rows, col(column).ilike(pattern))


def drop_placeholders(
    rows: DataFrame, columns: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Drop the rows where any of ``columns`` equals one of ``values``."""
    return delete_where(rows, reduce(or_, (text_in(name, values) for name in columns)))


def apply_retention(
    rows: DataFrame, column: str, days: int, as_of: Column
) -> DataFrame:
    """Drop the rows older than midnight ``days`` days before the date ``as_of``. Null timestamps are kept."""
    return rows.filter(isnull(column) | (col(column) >= retention_cutoff(as_of, days)))
