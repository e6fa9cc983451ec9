"""Distributed prefix sums within arbitrarily large groups, without sorting a whole group in one task.

Each row has a group, a size and a uniformly distributed 64-bit sort key (``draw``). The key's leading bits partition
each group into equal-width ranges. Only the range totals are accumulated per group, and each range then computes its
running total from its own start offset.

Duplicate rows share a sort key, so range partitioning cannot separate them. They are split into *runs* of bounded
length instead: a range sees one total per run, and offsets within each run are computed independently. Neither ranges
nor runs affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from portledger.session import shuffle_partitions
from portledger.sources.scratch import save

# A run contains the duplicates within a block of 2 ** RUN_BITS consecutive rows.
RUN_BITS = 16


def materialize_sorted_runs(
    df: DataFrame, group: Column, sort_key: Column, size: Column
) -> DataFrame:
    """Return each ``row`` as a struct with its ``run`` key, materialized so all reads and retries see the same runs."""
    block_id = shiftright(monotonically_increasing_id(), RUN_BITS)
    run_key = struct(
        group.alias("group"),
        sort_key.alias("draw"),
        size.alias("size"),
        block_id.alias("part"),
    )
    return save(df.select(run_key.alias("run"), struct("*").alias("row")))


def _range_key(df: DataFrame) -> Column:
    prefix_bits = shuffle_partitions(df.sparkSession).bit_length()
    return struct(
        "run.group", shiftright("run.draw", 64 - prefix_bits).alias("prefix")
    ).alias("range")


def _preceding_size(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def compute_range_offsets(rows: DataFrame) -> DataFrame:
    """Return each ``range`` (``group``, ``prefix``) with its total ``size`` and ``start`` offset within its group."""
    totals = rows.groupBy(_range_key(rows)).agg(F.sum("run.size").alias("size"))
    return totals.withColumn(
        "start",
        _preceding_size(Window.partitionBy("range.group").orderBy("range.prefix")),
    )


def _compute_run_offsets(rows: DataFrame, range_offsets: DataFrame) -> DataFrame:
    runs = rows.groupBy("run").agg(F.sum("run.size").alias("size"))
    # The window reuses the join's shuffle only if the join is not a broadcast join and the window is partitioned by
    # the range column as typed in ``range_offsets``.
    joined = (
        range_offsets.drop("size")
        .hint("shuffle_hash")
        .join(runs.select("*", _range_key(runs)), "range")
    )
    range_window = Window.partitionBy("range").orderBy(
        "run.draw", "run.size", "run.part"
    )
    return joined.withColumn(
        "start", col("start") + _preceding_size(range_window)
    ).drop("range", "size")


def with_offsets(rows: DataFrame, range_offsets: DataFrame) -> DataFrame:
    """Add ``group``, ``size``, ``offset`` and any extra columns of ``range_offsets``.

    ``offset`` is the total size of the preceding rows in the group.
    """
    joined = (
        rows.hint("merge")
        .join(_compute_run_offsets(rows, range_offsets), "run")
        .select("*", "run.group", "run.size")
    )
    offset = col("start") + _preceding_size(Window.partitionBy("run").orderBy(lit(0)))
    return joined.withColumn("offset", offset).drop("run", "start")
