"""Alerts for lines whose device port has changed since they were last reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from portledger.functions.text import composite_key
from portledger.operators.cleaning import blank_to_null, union_by_name
from portledger.operators.dedup import one_per_key
from portledger.operators.sequences import (
    SKEW_THRESHOLD_ROWS,
    BlockedWindow,
    number_block_keys,
)
from portledger.plans.feeds import CIRCUITS, POSITION_TEMPLATE, latest_first_order
from portledger.session import run_concurrently
from portledger.sources.warehouse import Step
from portledger.streaming.deliveries import DeliveryBatch, StreamJob
from portledger.tables import ARRIVAL_COLUMNS, CIRCUIT_PORT_KEY, Table, text

LINE_POSITIONS = Table("line_positions", ARRIVAL_COLUMNS | text("line position"))
CIRCUIT_MOVES = Table(
    "circuit_moves", ARRIVAL_COLUMNS | text("line old_position new_position")
)
_REQUIRED_COLUMNS = ("primary_no", *CIRCUIT_PORT_KEY)


def line_positions(circuit_feed: DataFrame) -> DataFrame:
    """Extract the line and position from each raw row, dropping rows missing the line or any part of the position."""
    valid_df = blank_to_null(circuit_feed, _REQUIRED_COLUMNS).dropna(
        subset=_REQUIRED_COLUMNS
    )
    position = lower(composite_key(POSITION_TEMPLATE)).alias("position")
    return valid_df.select(
        *ARRIVAL_COLUMNS, lower("primary_no").alias("line"), position
    )


def moves(
    last_seen_df: DataFrame,
    reported_df: DataFrame,
    long_key_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return the reported positions that differ from the line's previous one, using ``last_seen_df`` as the baseline."""
    positions_df = union_by_name(
        [
            last_seen_df.withColumn("is_new", lit(False)),
            reported_df.withColumn("is_new", lit(True)),
        ]
    )
    line_window = BlockedWindow(
        ["line"],
        ["delivery_date", "arrival_seq"],
        [col("delivery_date"), *number_block_keys("arrival_seq")],
    )
    lagged_df = line_window.walk(
        positions_df,
        lambda df, window: window.previous(df, "position", "old_position"),
        long_key_rows,
    )
    moved_df = lagged_df.filter(
        col("is_new") & (col("position") != col("old_position"))
    )
    return moved_df.select(
        *ARRIVAL_COLUMNS, "line", "old_position", col("position").alias("new_position")
    )


def _detect_moves(step: Step, deliveries: DeliveryBatch) -> None:
    last_seen_df = step.read(LINE_POSITIONS)
    reported_df = line_positions(deliveries.rows[CIRCUITS])
    run_concurrently(
        step.spark,
        lambda: step.append(CIRCUIT_MOVES, moves(last_seen_df, reported_df)),
        lambda: step.replace(
            LINE_POSITIONS,
            one_per_key(
                union_by_name([last_seen_df, reported_df]),
                ["line"],
                latest_first_order(),
            ),
        ),
    )


CIRCUIT_MOVES_JOB = StreamJob(
    "circuit_moves", {CIRCUITS: _REQUIRED_COLUMNS}, _detect_moves
)
