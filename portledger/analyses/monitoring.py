"""Data quality monitoring of the raw feeds, for issues that no cleaning rule covers yet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    lower,
    octet_length,
    posexplode,
    struct,
    unix_date,
    when,
)

from portledger.functions.numbers import exact_product
from portledger.functions.text import is_non_empty, is_integer_text
from portledger.operators.cleaning import union_by_name
from portledger.operators.rules import count_violations
from portledger.plans.feeds import Feed
from portledger.sources.scratch import save

# Circuit columns whose value distribution is stable from day to day.
STABLE_CIRCUIT_COLUMNS = (
    "bandwidth",
    "upe_vendor",
    "upe_port_status",
    "role",
    "product",
    "service_sla_slg",
    "physical_group_slg",
)


def _profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
    columns = feed.table.text_columns
    # Identify columns by index, which is cheaper to hash and shuffle than the column name.
    stack_args = ", ".join(f"{i}, {name}" for i, name in enumerate(columns))
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
    )

    value, count = col("value"), col("count")
    conditions = {
        "null_rows": value.isNull(),
        "blank_rows": value == "",
        "integer_rows": is_integer_text(value),
    }
    most_frequent = F.min(
        when(is_non_empty(value), struct((-count).alias("rank"), value))
    )
    value_counts = unpivoted.groupBy("column_no", "value").count()
    profiles = value_counts.groupBy("column_no").agg(
        *[
            F.sum(when(condition, count)).alias(name)
            for name, condition in conditions.items()
        ],
        F.count(value).alias("distinct_values"),
        F.max(octet_length(value)).cast("bigint").alias("max_bytes"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_rows"),
    )
    column_names = df.sparkSession.range(1).select(
        lit(feed.name).alias("table_name"),
        posexplode(lit(columns)).alias("column_no", "column_name"),
    )
    named_profiles = column_names.join(profiles, "column_no", "left").drop("column_no")
    return named_profiles.fillna(0, [*conditions, "distinct_values", "top_rows"])


def profile_columns(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile every text column: null, blank, integer and distinct counts, maximum length and most frequent value.

    Each feed is scanned once. Value counts are pre-aggregated before the shuffle, and all metrics derive from them.
    """
    return union_by_name(_profile_feed(feed, df) for feed, df in raw_feeds.items())


def _pair_consecutive_deliveries(counts: DataFrame) -> DataFrame:
    """Return one row per side of each ``pair`` of consecutive deliveries, with a ``weight`` that normalizes sizes."""
    by_date = Window.partitionBy("column_name").orderBy("delivery_date")
    sizes = counts.groupBy("column_name", "delivery_date").agg(
        F.sum("count").alias("size")
    )
    delivery = struct("delivery_date", "size")
    pair = struct(delivery.alias("new"), lag(delivery).over(by_date).alias("old"))
    pairs = sizes.select("column_name", pair.alias("pair")).filter(
        "pair.old IS NOT NULL"
    )
    stack_args = (
        "pair.new.delivery_date, pair.old.size, pair.old.delivery_date, -pair.new.size"
    )
    return pairs.selectExpr("*", f"stack(2, {stack_args}) AS (delivery_date, weight)")


def delivery_drift(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each column's distribution drift between consecutive deliveries: 0 if identical, 1 if disjoint.

    The metric is the total variation distance. It is summed as integers, so the result is independent of row order.
    """
    lowercased = raw_df.select(
        "delivery_date", *[lower(name).alias(name) for name in columns]
    )
    unpivoted = lowercased.unpivot("delivery_date", columns, "column_name", "value")
    counts = save(unpivoted.groupBy("column_name", "delivery_date", "value").count())

    weighted = counts.join(
        _pair_consecutive_deliveries(counts), ["column_name", "delivery_date"]
    )
    abs_diff = F.abs(F.sum(exact_product(col("count"), col("weight"))))
    value_diffs = weighted.groupBy("column_name", "pair", "value").agg(
        abs_diff.alias("gap")
    )
    max_total_diff = exact_product(2 * col("pair.new.size"), col("pair.old.size"))
    distance = F.sum("gap").cast("double") / max_total_diff.cast("double")
    return (
        value_diffs.groupBy("column_name", "pair")
        .agg(distance.alias("distance"))
        .selectExpr(
            "column_name",
            "pair.new.delivery_date",
            "pair.old.delivery_date AS previous_date",
            "distance",
        )
    )


def error_rate_spikes(
    raw_feeds: Mapping[Feed, DataFrame], window_days: int = 7, spike_factor: int = 2
) -> DataFrame:
    """Compute each audit's failure rate per delivery and flag spikes.

    A spike is a rate above ``spike_factor`` times the baseline rate of the preceding ``window_days`` days.
    """
    counts = union_by_name(
        count_violations(df, feed.rules(), ["delivery_date"]).withColumn(
            "table_name", lit(feed.name)
        )
        for feed, df in raw_feeds.items()
    )
    baseline_window = (
        Window.partitionBy("table_name", "remarks")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(-window_days, -1)
    )
    failures = col("occurrences")
    row_count = col("feed_rows")
    baseline_failures = F.sum(failures).over(baseline_window)
    baseline_row_count = F.sum(row_count).over(baseline_window)
    is_spike = exact_product(failures, baseline_row_count) > exact_product(
        spike_factor * baseline_failures, row_count
    )
    return counts.select(
        "table_name",
        "remarks",
        "delivery_date",
        failures,
        row_count,
        (failures / row_count).alias("rate"),
        (baseline_failures / baseline_row_count).alias("usual_rate"),
        coalesce(is_spike, lit(False)).alias("spike"),
    )
