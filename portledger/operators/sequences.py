"""Ordered window operations that avoid sorting a skewed key in a single task.

Keys with few rows use a plain window. A skewed key is split into blocks that follow the sort order, such as by day
and then by second. Each block is processed independently, and the carry-over from preceding blocks comes from a
one-row summary per block, which is processed recursively at the next coarser level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    hour,
    isnotnull,
    lit,
    lower,
    minute,
    second,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from portledger.operators.cleaning import union_by_name
from portledger.operators.joins import join_dimension, disable_broadcast
from portledger.sources.scratch import save

SKEW_THRESHOLD_ROWS = 10_000


def time_block_keys(time_col: str) -> list[Column]:
    """Return date and second-of-day block keys, so a block holds at most a million distinct timestamps."""
    return [
        col(time_col).cast("date"),
        (hour(time_col) * 60 + minute(time_col)) * 60 + second(time_col),
    ]


def number_block_keys(number_col: str) -> list[Column]:
    """Return a 64-bit integer's high bits as block keys. Regardless of gaps, a block has a few million values at most."""
    return [shiftright(number_col, 42), shiftright(number_col, 21)]


@dataclass(frozen=True)
class _CumulativeAggregate:
    """An aggregate over the preceding (or following) rows that can be merged from per-block partial aggregates."""

    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]
    direction: Callable[[str], Column]

    def run(
        self,
        df: DataFrame,
        keys: Sequence[str],
        block_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> DataFrame:
        """Add the cumulative aggregate of ``_value`` as ``_result``."""
        window = Window.partitionBy(*keys, *block_cols).orderBy(
            *map(self.direction, order_cols)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        cumulative_df = df.withColumn(
            "_result", self.aggregate("_value").over(preceding_window)
        )
        if not block_cols:
            return cumulative_df
        block_summaries_df = df.groupBy(*keys, *block_cols).agg(
            self.aggregate("_value").alias("_value")
        )
        carryover_df = self.run(
            block_summaries_df, keys, block_cols[:-1], block_cols[-1:]
        )
        carryover_df = carryover_df.select(
            *keys, *block_cols, col("_result").alias("_carried")
        )
        joined_df = cumulative_df.join(carryover_df, [*keys, *block_cols])
        return joined_df.withColumn(
            "_result", self.combine("_result", "_carried")
        ).drop("_carried")


_LAST_BEFORE = _CumulativeAggregate(F.max, coalesce, asc)
_FIRST_AFTER = _CumulativeAggregate(F.min, coalesce, desc)
_SUM_BEFORE = _CumulativeAggregate(
    F.sum,
    lambda block_sum, carryover: zeroifnull(block_sum) + zeroifnull(carryover),
    asc,
)


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``keys`` (compared exactly) and sorted by ``order``, which must have no ties or nulls.

    ``blocks`` are listed from coarsest to finest, and their sort order must be consistent with ``order``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[Column]

    def previous(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the last non-null ``value_col`` before the current row as ``output_col``."""
        return self._scan(
            df, _LAST_BEFORE, self._placed(value_col), output_col, col("_result.value")
        )

    def following(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the first non-null ``value_col`` after the current row as ``output_col``."""
        return self._scan(
            df, _FIRST_AFTER, self._placed(value_col), output_col, col("_result.value")
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key as ``output_col``."""
        return self._scan(
            df, _SUM_BEFORE, lit(1), output_col, zeroifnull("_result") + 1
        )

    def walk(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, BlockedWindow], DataFrame],
        skew_threshold: int = SKEW_THRESHOLD_ROWS,
    ) -> DataFrame:
        """Apply ``transform`` to all rows. Only keys with over ``skew_threshold`` rows incur the cost of blocks."""
        keys = list(self.keys)
        plain_window = replace(self, blocks=())
        skewed_keys_df = save(
            df.groupBy(*keys)
            .count()
            .filter(col("count") > skew_threshold)
            .select(*keys)
        )
        if skewed_keys_df.isEmpty():
            return transform(df, plain_window)
        unskewed_df, skewed_df = (
            df.join(skewed_keys_df, keys, how) for how in ("left_anti", "left_semi")
        )
        return transform(unskewed_df, plain_window).unionByName(
            transform(skewed_df, self)
        )

    def _placed(self, value_col: str) -> Column:
        return when(
            isnotnull(value_col),
            struct(struct(*self.order).alias("place"), col(value_col).alias("value")),
        )

    def _scan(
        self,
        df: DataFrame,
        aggregate: _CumulativeAggregate,
        value_expr: Column,
        output_col: str,
        result_expr: Column,
    ) -> DataFrame:
        block_exprs = {
            f"_block_{level}": block for level, block in enumerate(self.blocks)
        }
        df = df.withColumns({"_value": value_expr, **block_exprs})
        cumulative_df = aggregate.run(
            save(df) if block_exprs else df, self.keys, list(block_exprs), self.order
        )
        return cumulative_df.withColumn(output_col, result_expr).drop(
            "_value", "_result", *block_exprs
        )


def join_as_of(
    df: DataFrame,
    records_df: DataFrame,
    key_col: str,
    time_col: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Left join each row to the latest record with the same key at or before the row's timestamp.

    Both inputs must have the string column ``key_col`` and ``time_col``, and ``records_df`` must be unique on that
    pair. Records and distinct lookup timestamps are unioned into one timeline, which avoids joining each row to every
    record for its key.
    """
    key_and_time = [lower(key_col).alias(key_col), time_col]
    record_struct = struct(
        *[name for name in records_df.columns if name not in (key_col, time_col)]
    ).alias("_record")
    timeline_df = union_by_name(
        [
            records_df.select(*key_and_time, lit(False).alias("_asked"), record_struct),
            df.select(*key_and_time, lit(True).alias("_asked")).distinct(),
        ]
    ).dropna(subset=[key_col, time_col])
    filled_df = BlockedWindow(
        [key_col], [time_col, "_asked"], time_block_keys(time_col)
    ).walk(
        timeline_df,
        lambda subset_df, window: window.previous(subset_df, "_record", "_found"),
        skew_threshold,
    )
    lookup_df = filled_df.filter("_asked").select(key_col, time_col, "_found.*")
    return join_dimension(df, disable_broadcast(lookup_df), [key_col, time_col])
