"""Change history derived from the feeds. The master tables lack it because loads only upsert and never delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null, lag, lit, lower, struct

from portledger.functions.text import (
    INTEGER_PATTERN,
    composite_key,
    identifier,
    null_if_empty,
    remove_substring,
)
from portledger.operators.cleaning import blank_to_null, null_invalid, union_by_name
from portledger.operators.dedup import one_per_key
from portledger.operators.joins import join_required, disable_broadcast
from portledger.operators.rules import apply_repairs
from portledger.operators.sequences import (
    SKEW_THRESHOLD_ROWS,
    BlockedWindow,
    join_as_of,
    time_block_keys,
)
from portledger.plans.feeds import (
    CUSTOMERS,
    DEVICES,
    POSITION_TEMPLATE,
    Feed,
    customer_is_gone,
    device_is_gone,
    latest_first_order,
)
from portledger.plans.loads import Loads
from portledger.tables import CIRCUIT_PORT_KEY, Table, text

LINE_STATE_COLUMNS = (*CIRCUIT_PORT_KEY, "bandwidth", "upe_port_status")
LINE_VERSIONS = Table(
    "circuit_versions",
    {
        "line": "string",
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    }
    | text(" ".join(LINE_STATE_COLUMNS)),
)


def build_line_versions(
    *raw_circuits: DataFrame, long_key_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Build each line's SCD Type 2 history with gapless validity periods. Timestamp ties keep the minimum state."""
    state = struct(
        *[identifier(name).alias(name) for name in LINE_STATE_COLUMNS]
    ).alias("state")
    observations = union_by_name(
        df.select(
            identifier("primary_no").alias("line"),
            col("updated").alias("valid_from"),
            state,
        )
        for df in raw_circuits
    ).dropna()
    states = observations.groupBy("line", "valid_from").agg(
        F.min("state").alias("state")
    )

    def to_versions(df: DataFrame, window: BlockedWindow) -> DataFrame:
        changes = (
            window.previous(df, "state", "before")
            .filter(~equal_null("state", "before"))
            .drop("before")
        )
        return window.following(
            window.numbered(changes, "version_no"), "valid_from", "valid_to"
        )

    versions = BlockedWindow(
        ["line"], ["valid_from"], time_block_keys("valid_from")
    ).walk(states, to_versions, long_key_rows)
    return versions.select(
        "line", col("version_no").cast("int"), "valid_from", "valid_to", "state.*"
    )


def join_device_as_of(circuit_feed: DataFrame, device_feed: DataFrame) -> DataFrame:
    """As-of join each raw circuit row to the raw device row valid at its update time. Ties keep the latest arrival."""
    join_columns = [identifier("epe_name").alias("device"), "updated"]
    device_records = device_feed.select(
        *join_columns,
        col("arrival_seq").alias("device_seq"),
        col("updated").alias("device_updated"),
        col("status").alias("device_status"),
        null_if_empty(remove_substring("ip", "\r")).alias("device_ip"),
    )
    device_records = one_per_key(
        device_records, ["device", "updated"], [desc("device_seq")]
    )
    circuit_changes = circuit_feed.select("arrival_seq", *join_columns)
    return join_as_of(circuit_changes, device_records, "device", "updated").drop(
        "device", "updated"
    )


def find_out_of_order_overwrites(loads: Loads) -> DataFrame:
    """Find customer rows that overwrite a row with a later ``updated``, since daily loads apply in delivery order."""
    profile_key = lower(CUSTOMERS.key)
    previous_updated = lag("updated").over(
        Window.partitionBy(profile_key).orderBy("run_date")
    )
    versions = loads.versions(CUSTOMERS).select(
        "arrival_seq",
        profile_key.alias("profile_key"),
        col("run_date").alias("delivery_date"),
        "updated",
        previous_updated.alias("overwritten_updated"),
    )
    return versions.filter(col("updated") < col("overwritten_updated"))


def find_stale_rows(feed: Feed, raw_df: DataFrame, master: DataFrame) -> DataFrame:
    """Find device or customer master rows whose latest feed row marks them as removed. Loads ignore such removals."""
    is_removed = {DEVICES: device_is_gone, CUSTOMERS: customer_is_gone}[feed]
    latest = one_per_key(
        feed.with_key(apply_repairs(raw_df, feed.rules())),
        [feed.key],
        latest_first_order(),
    )
    removed = latest.filter(is_removed()).select(
        feed.key, col("status").alias("feed_status"), "delivery_date"
    )
    return join_required(master, disable_broadcast(removed), [feed.key]).select(
        lit(feed.master.name).alias("table_name"),
        col(feed.key).alias("master_key"),
        col("status").alias("master_status"),
        "feed_status",
        "delivery_date",
    )


def find_superseded_circuits(circuit_feed: DataFrame, circuits: DataFrame) -> DataFrame:
    """Find master circuits whose line was last reported on a different port.

    Moving a line creates a new key, so the old row remains in the master table.
    """
    line_key = ["red_group_id", "primary_no"]

    def with_position(df: DataFrame, output_column: str) -> DataFrame:
        df = blank_to_null(
            null_invalid(df, ["epe_port"], INTEGER_PATTERN),
            [*line_key, *CIRCUIT_PORT_KEY],
        )
        return df.dropna(subset=line_key).withColumn(
            output_column, lower(composite_key(POSITION_TEMPLATE))
        )

    latest = one_per_key(
        with_position(circuit_feed, "feed_position"), line_key, latest_first_order()
    ).dropna(subset=CIRCUIT_PORT_KEY)
    feed_positions = latest.select(*line_key, "feed_position", "delivery_date")
    joined = join_required(
        with_position(circuits, "master_position"),
        disable_broadcast(feed_positions),
        line_key,
    )
    moved = joined.filter(col("master_position") != col("feed_position"))
    return moved.select("red_id", "master_position", "feed_position", "delivery_date")
