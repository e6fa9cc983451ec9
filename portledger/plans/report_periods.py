"""Compact daily report snapshots into validity periods (SCD Type 2).

Most rows are unchanged for months, so they are stored once per period instead of once per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
)

from portledger.functions.dates import date_array
from portledger.operators.packing import PackedColumns
from portledger.plans.loads import is_effective_on
from portledger.tables import REPORT, Table

_CONTENT_TYPES = {
    name: data_type for name, data_type in REPORT.types.items() if name != "updated"
}
REPORT_PERIODS = Table(
    "epe_detail_periods",
    _CONTENT_TYPES | {"copies": "bigint", "valid_from": "date", "valid_to": "date"},
)

_RUNS_PER_BLOCK = 32


def _collect_occurrences(daily_df: DataFrame, num_runs: int) -> DataFrame:
    """For each ``content``, collect the runs it appears in as ``seen``, a sorted array of ``(run, copies)`` structs."""
    block_offset = col("run") % _RUNS_PER_BLOCK
    run_counts = [
        struct(
            (col("block") + offset).alias("run"),
            count_if(block_offset == offset).alias("copies"),
        )
        for offset in range(min(max(num_runs, 1), _RUNS_PER_BLOCK))
    ]
    grouped_by_block = daily_df.withColumn("block", col("run") - block_offset).groupBy(
        "content", "block"
    )
    occurrences_df = grouped_by_block.agg(array(*run_counts).alias("seen"))
    if num_runs > _RUNS_PER_BLOCK:
        occurrences_df = occurrences_df.groupBy("content").agg(
            sort_array(flatten(collect_list("seen"))).alias("seen")
        )
    return occurrences_df.select(
        "content", F.filter("seen", lambda entry: entry["copies"] > 0).alias("seen")
    )


def _find_period_boundaries(direction: int) -> Column:
    """Return the entries of ``seen`` that start (``direction=-1``) or end (``direction=1``) a period."""

    def is_boundary(entry: Column, index: Column) -> Column:
        neighbor = get("seen", index + direction)
        return (
            neighbor.isNull()
            | (neighbor["run"] != entry["run"] + direction)
            | (neighbor["copies"] != entry["copies"])
        )

    return F.filter("seen", is_boundary)


def compact_reports(reports_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return one row per distinct report row and period of consecutive ``run_dates`` with the same ``copies`` count.

    Counts are pre-aggregated for a whole block of dates before the shuffle, so an unchanged row is shuffled once per
    block instead of once per date. The periods are then derived from those counts.
    """
    dates = date_array(sorted(run_dates))
    content = PackedColumns("content", list(_CONTENT_TYPES))
    run_index = (
        (array_position(dates, col("updated").cast("date")) - 1)
        .cast("int")
        .alias("run")
    )
    boundaries = arrays_zip(
        _find_period_boundaries(-1).alias("first"),
        _find_period_boundaries(1).alias("last"),
    )
    periods_df = _collect_occurrences(
        reports_df.select(content.packed, run_index), len(run_dates)
    ).select("content", inline(boundaries))
    validity_columns = {
        "valid_from": get(dates, col("first.run")),
        "valid_to": get(dates, col("last.run") + 1),
    }
    periods_df = periods_df.withColumns(
        {"copies": col("first.copies"), **validity_columns}
    )
    return content.unpack(periods_df).select(*REPORT_PERIODS.columns)


def get_report_as_of(periods_df: DataFrame, run_date: date) -> DataFrame:
    """Reconstruct the report for ``run_date`` from the validity periods, without the ``updated`` column."""
    effective_df = periods_df.filter(
        is_effective_on(col("valid_from"), col("valid_to"), lit(run_date))
    )
    return effective_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *_CONTENT_TYPES
    )
