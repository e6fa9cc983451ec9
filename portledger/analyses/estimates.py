"""Approximate feed statistics from fixed-size sketches, in a single pass with shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from portledger.functions.dates import start_of_day, retention_cutoff, seconds_between
from portledger.functions.text import identifier
from portledger.operators.cleaning import union_by_name
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, Feed
from portledger.sources.warehouse import Warehouse
from portledger.tables import Table

SKETCH_KEY_COLUMNS = {
    CIRCUITS: "primary_no",
    DEVICES: "epe_name",
    CORES: "cable_name",
    CUSTOMERS: "service_id",
}
KEY_SKETCHES = Table(
    "key_sketches",
    {
        "table_name": "string",
        "delivery_date": "date",
        "feed_rows": "bigint",
        "sketch": "binary",
    },
)
# 2**14 registers take 16 KB and have a standard error of 0.8 %.
SKETCH_LG_CONFIG_K = 14
LAG_QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}
# The rank error of a quantile is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
# Per-partition sketches are pre-merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256


def store_key_sketches(
    warehouse: Warehouse, raw_feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Upsert one HyperLogLog sketch of the keys per feed and delivery, and return all stored sketches."""
    delivery_key = ["table_name", "delivery_date"]
    keys = union_by_name(
        df.select(
            lit(feed.name).alias("table_name"),
            "delivery_date",
            identifier(SKETCH_KEY_COLUMNS[feed]).alias("key"),
        )
        for feed, df in raw_feeds.items()
    )
    sketches = keys.groupBy(*delivery_key).agg(
        count("*").alias("feed_rows"),
        hll_sketch_agg("key", SKETCH_LG_CONFIG_K).alias("sketch"),
    )
    existing = warehouse.read(KEY_SKETCHES).withColumn("is_new", lit(False))
    combined = existing.unionByName(sketches.withColumn("is_new", lit(True)))
    latest = combined.groupBy(*delivery_key).agg(
        *[max_by(name, "is_new").alias(name) for name in ("feed_rows", "sketch")]
    )
    return warehouse.full_refresh(KEY_SKETCHES, latest)


def estimate_distinct_keys(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct keys per delivery and over the trailing ``window_days`` days, using only stored sketches."""
    is_same_day = col("age") == 0
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    merged = exploded.groupBy(
        "table_name", date_add("delivery_date", "age").alias("delivery_date")
    ).agg(
        F.max(when(is_same_day, col("feed_rows"))).alias("feed_rows"),
        hll_union_agg(when(is_same_day, col("sketch"))).alias("keys_day"),
        hll_union_agg("sketch").alias("keys_week"),
    )
    # The estimate of an unmerged sketch depends on row order. A union with itself makes it deterministic.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name))
        for name in ("keys_day", "keys_week")
    }
    return merged.filter(isnotnull("feed_rows")).withColumns(estimates)


def estimate_feed_lag(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each delivery's update-to-delivery lag quantiles in seconds and its count of rows too old to archive."""
    lags = union_by_name(
        df.filter(isnotnull("updated")).select(
            lit(feed.name).alias("table_name"),
            "delivery_date",
            seconds_between(col("updated"), start_of_day("delivery_date")).alias("lag"),
            (
                col("updated") < retention_cutoff("delivery_date", feed.retention_days)
            ).alias("expired"),
        )
        for feed, df in raw_feeds.items()
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lags.groupBy("table_name", "delivery_date").agg(
        count("*").alias("timed_rows"),
        count_if("expired").alias("expired_rows"),
        *[quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)],
    )


def find_hot_devices(core_feed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all devices with at least ``min_share`` of the core rows that have a device name.

    Devices below half of ``min_share`` are never returned. A frequent-items sketch that tracks m items has a count
    error of at most 3.5 / m of all rows. The sketch is sized for an error of a quarter of ``min_share``, and the
    cutoff is three quarters of ``min_share``.
    """
    max_items_tracked = ceil(3.5 * 4 / min_share)
    top_k = ceil(2 / min_share)
    device_names = core_feed.select(identifier("ne_id").alias("device")).dropna()
    partial_sketches = device_names.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        expr(f"approx_top_k_accumulate(device, {max_items_tracked})").alias("sketch"),
        count("*").alias("total_rows"),
    )
    # Group by a constant so that an empty feed yields no rows. A global aggregate would fail with no sketches to merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (device, estimated_rows)",
        "total_rows",
    )
    return counts.filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
