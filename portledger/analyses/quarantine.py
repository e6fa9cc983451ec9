"""Row-level load auditing: which raw rows are rejected and why, and which values are repaired."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from portledger.operators.cleaning import union_by_name
from portledger.operators.dedup import find_duplicate_keys, one_per_key
from portledger.operators.joins import (
    join_dimension,
    join_required,
    mark_referenced,
    disable_broadcast,
)
from portledger.operators.rules import apply_repairs, repaired_columns, apply_rules
from portledger.plans.feeds import CORES, DEVICES, Feed
from portledger.plans.loads import Loads
from portledger.sources.scratch import save, scratch_scope
from portledger.sources.warehouse import Warehouse
from portledger.tables import ARRIVAL_COLUMNS, Table

_ROW_ID_COLUMNS = [*ARRIVAL_COLUMNS, "origin"]


def quarantine_table(feed: Feed) -> Table:
    return Table(
        f"{feed.name}_quarantine",
        {**feed.table.types, "reason": "string", "kept_seq": "bigint"},
    )


def _mark_ambiguous(valid_df: DataFrame) -> DataFrame:
    joined = join_dimension(
        valid_df, find_duplicate_keys(valid_df, ["epe_name"]), ["epe_name"]
    )
    return joined.select(
        *_ROW_ID_COLUMNS,
        when(isnotnull("row_count"), "ambiguous").alias("reason"),
        "kept_seq",
    )


def _mark_duplicates(valid_df: DataFrame, key: str) -> DataFrame:
    """Flag all but the first row per key. The first row is joined back so that a hot key cannot skew one task."""
    arrival = struct("arrival_seq", "origin")
    first_rows = one_per_key(valid_df, [key], ["arrival_seq", "origin"]).select(
        key, arrival.alias("first")
    )
    is_duplicate = arrival != col("first")
    return join_dimension(valid_df, disable_broadcast(first_rows), [key]).select(
        *_ROW_ID_COLUMNS,
        when(is_duplicate, "duplicate").alias("reason"),
        when(is_duplicate, col("first.arrival_seq")).alias("kept_seq"),
    )


def compute_row_outcomes(
    feed: Feed, raw_df: DataFrame, devices: DataFrame | None = None
) -> DataFrame:
    """Return the arrival columns, ``origin`` and first rejection ``reason`` (null if loaded) of each row in a batch.

    For a duplicate, ``kept_seq`` identifies the row loaded instead. ``raw_df`` must have an ``origin`` column to
    distinguish exact duplicates (see ``with_origin_hash``). The cores feed also requires the ``devices`` master.

    The rules and the device lookup are evaluated once, on only the columns they need. Duplicate detection then
    compares just the keys of the valid rows.
    """
    df = feed.with_key(apply_rules(raw_df, feed.rules()))
    if feed is CORES:
        df = mark_referenced(df, devices, {"ne_id": "epe_name"}, "known")
        df = df.withColumn(
            "reason", coalesce("reason", when(~col("known"), "unknown_device"))
        )
    validated_df = save(df.select(*_ROW_ID_COLUMNS, feed.key, "reason")).withColumn(
        "kept_seq", lit(None).cast("bigint")
    )
    valid_df = validated_df.filter(isnull("reason"))
    rejected_df = validated_df.filter(isnotnull("reason")).drop(feed.key)
    return union_by_name(
        [
            rejected_df,
            (
                _mark_ambiguous(valid_df)
                if feed is DEVICES
                else _mark_duplicates(valid_df, feed.key)
            ),
        ]
    )


def quarantine_rejected_rows(
    warehouse: Warehouse,
    feed: Feed,
    raw_df: DataFrame,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Write the rejected rows of ``raw_df`` and their reasons to the quarantine table, and return the stored rows.

    Full-width rows are joined only once, on the row ID, so a hot device or key cannot skew the join.
    """
    with scratch_scope():
        rejected_df = compute_row_outcomes(feed, raw_df, devices).filter(
            isnotnull("reason")
        )
        return warehouse.full_refresh(
            quarantine_table(feed), raw_df.join(rejected_df, _ROW_ID_COLUMNS)
        )


def reconcile_row_counts(outcomes: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count ``outcomes`` per feed and delivery. Evaluating the result raises if the totals differ from ``delivered``."""
    delivery_keys = ["table_name", "delivery_date"]
    totals = (
        union_by_name([outcomes, delivered])
        .groupBy(*delivery_keys, "outcome")
        .agg(count("*").alias("feed_rows"))
    )
    signed_count = when(isnull("outcome"), col("feed_rows")).otherwise(
        -col("feed_rows")
    )
    reconciled = totals.withColumn(
        "missing", F.sum(signed_count).over(Window.partitionBy(*delivery_keys))
    )
    error_message = concat_ws(
        " ", "missing", lit("rows are unaccounted for in"), *delivery_keys
    )
    condition = when(col("missing") == 0, isnotnull("outcome")).otherwise(
        raise_error(error_message)
    )
    return reconciled.filter(condition).drop("missing")


def compute_control_totals(
    raw_feeds: Mapping[Feed, DataFrame], devices: DataFrame
) -> DataFrame:
    """Count rows per feed, delivery and outcome, and reconcile them against an independent count of the input."""
    outcomes, delivered = [], []
    for feed, df in raw_feeds.items():
        delivery_columns = [lit(feed.name).alias("table_name"), "delivery_date"]
        outcome = coalesce("reason", lit("loaded")).alias("outcome")
        outcomes.append(
            compute_row_outcomes(feed, df, devices).select(*delivery_columns, outcome)
        )
        delivered.append(df.select(*delivery_columns))
    return reconcile_row_counts(union_by_name(outcomes), union_by_name(delivered))


def conflicting_duplicates(loads: Loads, feed: Feed) -> DataFrame:
    """Return rows dropped by deduplication whose values differ from those of the retained row.

    The comparison is case-insensitive. ``is_newer`` is true if the dropped row was updated later at the source.
    """
    accepted = loads.accepted(feed)
    keys = [feed.key, "run_date"]
    compare_columns = sorted(set(feed.master.text_columns) - {feed.key})
    kept_exprs = [
        f"{name} AS kept_{name}"
        for name in ("arrival_seq", "updated", *compare_columns)
    ]
    deduplicated = one_per_key(accepted, keys, ["arrival_seq"]).selectExpr(
        *keys, *kept_exprs
    )
    diff_sql = ", ".join(
        f"if(lower({name}) <=> lower(kept_{name}), NULL, '{name}')"
        for name in compare_columns
    )
    duplicates = join_required(accepted, disable_broadcast(deduplicated), keys).filter(
        "arrival_seq <> kept_arrival_seq"
    )
    conflicts = duplicates.selectExpr(
        f"'{feed.name}' AS table_name",
        "arrival_seq",
        "kept_arrival_seq AS kept_seq",
        f"concat_ws(',', {diff_sql}) AS differing_columns",
        "(updated > kept_updated) IS TRUE AS is_newer",
    )
    return conflicts.filter("differing_columns <> ''").distinct()


def build_repair_audit_trail(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the old and new value of every repair, including in rejected rows. Exact duplicates appear once."""
    rules = feed.rules()
    columns = repaired_columns(rules)
    stack_args = ", ".join(f"'{name}', sent_{name}, {name}" for name in columns)
    with_original_values = raw_df.selectExpr(
        "*", *[f"{name} AS sent_{name}" for name in columns]
    )
    unpivoted = apply_repairs(with_original_values, rules).selectExpr(
        f"'{feed.name}' AS table_name",
        "arrival_seq",
        f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    return unpivoted.filter(~equal_null("old_value", "new_value")).distinct()
