"""Integrity checks for orphaned, duplicate, colliding and misspelt keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from portledger.functions.text import (
    composite_key,
    identifier,
    remove_substring,
    template_columns,
    text_in,
)
from portledger.operators.cleaning import union_by_name
from portledger.operators.dedup import find_duplicate_keys
from portledger.operators.joins import join_dimension, mark_referenced
from portledger.operators.keys import aggregate_by
from portledger.operators.orphans import count_orphan_keys
from portledger.operators.rules import filter_valid_rows
from portledger.operators.similarity import find_one_edit_matches
from portledger.plans.feeds import CIRCUITS, DEVICES
from portledger.plans.report import CUSTOMER_COLUMNS, select_preferred_profiles
from portledger.tables import (
    CIRCUIT_MASTER,
    CORE_FEED,
    CUSTOMER_MASTER,
    DEVICE_MASTER,
    GEOGRAPHY,
    Table,
)

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    (CIRCUIT_MASTER, "epe_name", DEVICE_MASTER, "epe_name"),
    (CORE_FEED, "ne_id", DEVICE_MASTER, "epe_name"),
    (CIRCUIT_MASTER, "red_group_id", CUSTOMER_MASTER, "service_id"),
    (DEVICE_MASTER, "exc", GEOGRAPHY, "exc"),
)


def check_referential_integrity(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count the orphaned rows and keys for each foreign key, along with the count that an audit would log."""
    return union_by_name(
        count_orphan_keys(read_table(child), read_table(parent), child_key, parent_key)
        .select(lit(f"{child.name}.{child_key}").alias("child"), "*")
        .withColumnRenamed("certain_keys", "logged_keys")
        for child, child_key, parent, parent_key in FOREIGN_KEYS
    )


def find_duplicate_device_names(device_feed: DataFrame) -> DataFrame:
    """Find device names duplicated within a delivery, with details to help the source identify the correct row."""
    return find_duplicate_keys(
        device_feed.withColumn("device", identifier("epe_name")),
        ["delivery_date", "device"],
        F.min("arrival_seq").alias("first_seq"),
        count_distinct(identifier("serial")).alias("serials"),
        count_if(text_in("status", ["In Service"])).alias("in_service_rows"),
        count_if(text_in("status", ["Pending Installation"])).alias("pending_rows"),
    ).withColumnRenamed("row_count", "feed_rows")


def resolve_ambiguous_devices(
    device_feed: DataFrame, devices: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Return device names that a daily load drops as ambiguous, with a proposed row and the affected circuit count.

    A planned replacement reuses the name of the device it replaces, so if exactly one row is in service, that row is
    proposed. Otherwise, if all rows have the same content, the first is proposed. Circuits are excluded from the
    report for as long as their device is missing from the master table.
    """
    content = struct(*map(lower, DEVICE_MASTER.columns))
    in_service = text_in("status", ["In Service"])
    proposed_seq = when(
        count_if(in_service) == 1, F.min(when(in_service, col("arrival_seq")))
    )
    proposed_seq = proposed_seq.when(
        F.min(content) == F.max(content), F.min("arrival_seq")
    )
    valid_devices = filter_valid_rows(device_feed, DEVICES.rules()).dropna(
        subset=["epe_name"]
    )
    ambiguous = find_duplicate_keys(
        valid_devices, ["delivery_date", "epe_name"], proposed_seq.alias("proposed_seq")
    )

    circuit_counts = aggregate_by(circuits, ["epe_name"], count("*").alias("circuits"))
    enriched = mark_referenced(
        join_dimension(ambiguous, circuit_counts, ["epe_name"]),
        devices,
        ["epe_name"],
        "in_master",
    )
    return enriched.withColumnsRenamed(
        {"epe_name": "device", "row_count": "feed_rows"}
    ).fillna(0, ["circuits"])


def find_conflicting_profiles(customers: DataFrame) -> DataFrame:
    """Find services whose profiles disagree on customer or service level, with the profile used in the report."""
    service = lower("service_id").alias("service")
    counts = customers.groupBy(service).agg(
        count("*").alias("profiles"),
        count_distinct(lower("customer_account")).alias("customers"),
        count_distinct(lower("commercial_slg")).alias("levels"),
    )
    preferred = select_preferred_profiles(customers).select(
        service, "customer_ref_id", *CUSTOMER_COLUMNS
    )
    return counts.filter((col("customers") > 1) | (col("levels") > 1)).join(
        preferred, "service"
    )


def find_key_collisions(circuit_feed: DataFrame) -> DataFrame:
    """Find composite circuit keys where different raw values collide, due to null versus '' or embedded delimiters."""
    key_parts = [lower(name) for name in template_columns(CIRCUITS.key_template)]
    variants = circuit_feed.groupBy(
        lower(composite_key(CIRCUITS.key_template)).alias("key_text"), *key_parts
    ).agg(count("*").alias("feed_rows"), F.min("arrival_seq").alias("first_seq"))
    per_key = variants.groupBy("key_text").agg(
        count("*").alias("variants"),
        F.sum("feed_rows").alias("feed_rows"),
        F.min("first_seq").alias("first_seq"),
    )
    return per_key.filter(col("variants") > 1)


def find_shared_identifiers(devices: DataFrame, device_feed: DataFrame) -> DataFrame:
    """Find IP addresses and serial numbers shared by multiple devices across the master table and the feed."""
    device_records = union_by_name(
        df.select(
            identifier("epe_name").alias("device"),
            identifier(remove_substring("ip", "\r")).alias("ip"),
            identifier("serial").alias("serial"),
        )
        for df in (devices, device_feed)
    )
    device_identifiers = (
        device_records.unpivot("device", ["ip", "serial"], "kind", "identifier")
        .dropna()
        .distinct()
    )
    counts = device_identifiers.groupBy("kind", "identifier").agg(
        count("*").alias("devices"),
        F.min("device").alias("first_device"),
        F.max("device").alias("last_device"),
    )
    return counts.filter(col("devices") > 1)


def suggest_device_names(
    circuit_feed: DataFrame, core_feed: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return feed device names missing from the master table, with suggested known names at edit distance 1."""
    known_names = devices.select(lower("epe_name").alias("name")).dropna()
    feed_names = circuit_feed.select(identifier("epe_name").alias("name")).union(
        core_feed.select(identifier("ne_id"))
    )
    unknown_names = (
        feed_names.dropna()
        .groupBy("name")
        .count()
        .join(known_names, "name", "left_anti")
    )
    return unknown_names.join(
        find_one_edit_matches(unknown_names.select("name"), known_names), "name", "left"
    ).select(
        col("name").alias("unknown_name"),
        col("count").alias("feed_rows"),
        zeroifnull("matches").alias("candidates"),
        col("lowest").alias("suggestion"),
    )
