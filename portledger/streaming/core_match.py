"""Match each reported circuit to the cable cores reported on its port within two days before or after.

A stream-stream join would fan out to every circuit-core pair on a port. Cores are instead pre-aggregated by port and
day, so each circuit joins to at most one row. A circuit stays open until the core feed passes its window, and a core
count is retained until the circuit feed passes its window, so either feed may lag the other by any number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_diff,
    least,
    lit,
    struct,
    zeroifnull,
)

from portledger.operators.cleaning import blank_to_null, union_by_name
from portledger.operators.joins import join_dimension
from portledger.operators.keys import aggregate_by, length_prefixed_key
from portledger.plans.feeds import CIRCUITS, CORES
from portledger.session import run_concurrently
from portledger.sources.scratch import save
from portledger.sources.warehouse import Step, Warehouse
from portledger.streaming.deliveries import DeliveryBatch, StreamJob
from portledger.tables import ARRIVAL_COLUMNS, CIRCUIT_PORT_KEY, CORE_PORT_KEY, Table

WINDOW_DAYS = 2
_MATCH_COLUMNS = {
    "arrival_seq": "bigint",
    "core_rows": "bigint",
    "first_core_date": "date",
}
RECENT_CORES = Table(
    "recent_core_counts", {"port": "string", "delivery_date": "date", "cores": "bigint"}
)
OPEN_MATCHES = Table(
    "open_core_matches", _MATCH_COLUMNS | {"port": "string", "delivery_date": "date"}
)
SETTLED_MATCHES = Table("settled_core_matches", _MATCH_COLUMNS)


def _select_port_keys(df: DataFrame, port_cols: tuple[str, ...]) -> DataFrame:
    return blank_to_null(df, port_cols).select(
        *ARRIVAL_COLUMNS,
        length_prefixed_key(port_cols).alias("port"),
        lit(True).alias("is_new"),
    )


def _is_window_closed(dates: list[date]) -> Column:
    """Return whether the latest of a feed's delivery ``dates`` is past the end of the row's match window."""
    return date_add("delivery_date", WINDOW_DAYS) < dates[-1] if dates else lit(False)


def _update_matches(step: Step, deliveries: DeliveryBatch) -> None:
    grouped_cores = (
        _select_port_keys(deliveries.rows[CORES], CORE_PORT_KEY)
        .dropna()
        .groupBy("port", "delivery_date", "is_new")
    )
    counts_df = save(
        union_by_name(
            [
                step.read(RECENT_CORES),
                grouped_cores.agg(count_distinct("arrival_seq").alias("cores")),
            ]
        )
    )
    port_counts_df = aggregate_by(
        counts_df,
        ["port"],
        collect_list(struct("delivery_date", "cores", "is_new")).alias("days"),
    )

    def is_uncounted_match(daily_count: Column) -> Column:
        """Match counts within the window, skipping those the circuit already included in an earlier batch."""
        in_window = (
            F.abs(date_diff(daily_count["delivery_date"], "delivery_date"))
            <= WINDOW_DAYS
        )
        return in_window & (daily_count["is_new"] | col("is_new"))

    circuits_df = union_by_name(
        [
            step.read(OPEN_MATCHES),
            _select_port_keys(deliveries.rows[CIRCUITS], CIRCUIT_PORT_KEY),
        ]
    )
    circuits_df = join_dimension(circuits_df, port_counts_df, ["port"]).withColumn(
        "days", F.filter("days", is_uncounted_match)
    )
    additional_cores = aggregate(
        "days.cores", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    running_totals = {
        "core_rows": zeroifnull("core_rows") + zeroifnull(additional_cores),
        "first_core_date": least("first_core_date", array_min("days.delivery_date")),
    }
    matches_df = save(
        circuits_df.withColumns(running_totals).select(*OPEN_MATCHES.columns)
    )

    is_settled = _is_window_closed(deliveries.dates[CORES])
    run_concurrently(
        step.spark,
        lambda: step.append(SETTLED_MATCHES, matches_df.filter(is_settled)),
        lambda: step.replace(OPEN_MATCHES, matches_df.filter(~is_settled)),
        lambda: step.replace(
            RECENT_CORES,
            counts_df.filter(~_is_window_closed(deliveries.dates[CIRCUITS])),
        ),
    )


def core_matches(warehouse: Warehouse) -> DataFrame:
    """Return every circuit row so far with its matching core count. Counts for open matches may still increase."""
    return warehouse.read(SETTLED_MATCHES).unionByName(
        warehouse.read(OPEN_MATCHES).select(*_MATCH_COLUMNS)
    )


CORE_MATCH_JOB = StreamJob(
    "core_match", {CIRCUITS: CIRCUIT_PORT_KEY, CORES: CORE_PORT_KEY}, _update_matches
)
