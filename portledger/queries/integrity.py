"""Data integrity queries: orphaned keys, duplicates, key collisions and misspelled names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import customers, integrity
from portledger.operators import orphans
from portledger.sources.parquet import read_table, read_tables
from portledger.tables import (
    CIRCUIT_FEED,
    CIRCUIT_MASTER,
    CORE_FEED,
    CUSTOMER_FEED,
    CUSTOMER_MASTER,
    DEVICE_FEED,
    DEVICE_MASTER,
)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master circuits excluded from the report because their device is unknown (SQL ``NOT IN`` semantics)."""
    circuits, devices = read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER)
    return orphans.find_orphans(circuits, devices, "epe_name", "epe_name").select(
        "red_id", "red_group_id", "epe_name"
    )


def flag_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw core row's device is missing from the master and from the feed; null if indeterminate."""
    cores, device_master, device_feed = read_tables(
        spark, data_dir, CORE_FEED, DEVICE_MASTER, DEVICE_FEED
    )
    flagged = orphans.flag_orphans(
        cores.select("arrival_seq", "ne_id"),
        device_master,
        "ne_id",
        "epe_name",
        "not_in_master",
    )
    return orphans.flag_orphans(
        flagged, device_feed, "ne_id", "epe_name", "not_in_feed"
    )


def count_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and distinct orphan keys for each foreign key relationship between the inventory tables."""
    return integrity.check_referential_integrity(partial(read_table, spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate device names within a delivery, so the source system can confirm the correct row."""
    return integrity.find_duplicate_device_names(
        read_table(spark, data_dir, DEVICE_FEED)
    )


def resolve_ambiguous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each device name duplicated within a delivery, propose a row to load and count the affected circuits."""
    inputs = read_tables(spark, data_dir, DEVICE_FEED, DEVICE_MASTER, CIRCUIT_MASTER)
    return integrity.resolve_ambiguous_devices(*inputs)


def one_per_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with conflicting profiles, where deduplication decides the reported customer or service level."""
    return integrity.find_conflicting_profiles(
        read_table(spark, data_dir, CUSTOMER_MASTER)
    )


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find composite circuit keys that collide across different raw values, causing the load to merge their rows."""
    return integrity.find_key_collisions(read_table(spark, data_dir, CIRCUIT_FEED))


def shared_device_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses and serial numbers shared by more than one device."""
    return integrity.find_shared_identifiers(
        *read_tables(spark, data_dir, DEVICE_MASTER, DEVICE_FEED)
    )


def suggest_device_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known device name for each unknown name in the circuit and core feeds, using fuzzy matching."""
    return integrity.suggest_device_names(
        *read_tables(spark, data_dir, CIRCUIT_FEED, CORE_FEED, DEVICE_MASTER)
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate customer names that probably refer to the same customer."""
    return customers.find_similar_customer_names(
        *read_tables(spark, data_dir, CUSTOMER_MASTER, CUSTOMER_FEED)
    )
