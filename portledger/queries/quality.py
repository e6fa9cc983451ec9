"""Data quality queries: quarantine, load reconciliation, profiling and drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import monitoring, quarantine
from portledger.operators.cleaning import union_by_name
from portledger.operators.merge import compute_change_set
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS, Feed
from portledger.queries.common import (
    load_daily_batches,
    create_warehouse,
    load_single_batch,
    read_feeds,
)
from portledger.sources.parquet import read_table, with_origin_hash
from portledger.tables import CIRCUIT_FEED, CIRCUIT_MASTER, DEVICE_MASTER, Table, text

CIRCUIT_CHANGES = Table("upe_main_changes", text("red_id action changed_columns"))


def _run_quarantine(
    spark: SparkSession, data_dir: str, feed: Feed, devices: DataFrame | None = None
) -> DataFrame:
    raw_df = with_origin_hash(read_table(spark, data_dir, feed.table))
    return quarantine.quarantine_rejected_rows(
        create_warehouse(spark, data_dir), feed, raw_df, devices
    )


def quarantine_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected circuit rows in full, and return each rejection reason and the row kept instead."""
    return _run_quarantine(spark, data_dir, CIRCUITS).select(
        "arrival_seq", "reason", "kept_seq"
    )


def quarantine_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected device rows in full, and return each rejection reason."""
    return _run_quarantine(spark, data_dir, DEVICES).select(
        "arrival_seq", "epe_name", "reason"
    )


def quarantine_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected core rows in full, and return each rejection reason and the row kept instead."""
    devices = read_table(spark, data_dir, DEVICE_MASTER)
    return _run_quarantine(spark, data_dir, CORES, devices).select(
        "arrival_seq", "reason", "kept_seq"
    )


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected customer rows in full, and return each rejection reason and the row kept instead."""
    return _run_quarantine(spark, data_dir, CUSTOMERS).select(
        "arrival_seq", "reason", "kept_seq"
    )


def feed_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and rejected rows per feed, delivery and reason. Fail unless they reconcile with the rows read."""
    raw_feeds = {
        feed: with_origin_hash(df)
        for feed, df in read_feeds(spark, data_dir, FEEDS).items()
    }
    return quarantine.compute_control_totals(
        raw_feeds, read_table(spark, data_dir, DEVICE_MASTER)
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped duplicates whose values differ from the earlier row kept for the same key and delivery."""
    loads = load_daily_batches(spark, data_dir, CIRCUITS, CORES, CUSTOMERS)
    return union_by_name(
        quarantine.conflicting_duplicates(loads, feed) for feed in loads.raw
    )


def repair_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of old and new values changed by cleaning in any feed, so they can be fixed at source."""
    return union_by_name(
        quarantine.build_repair_audit_trail(feed, df)
        for feed, df in read_feeds(spark, data_dir, FEEDS).items()
    )


def upsert_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the circuit upsert, classifying each key as inserted, updated, unchanged or absent from the batch."""
    accepted_df = load_single_batch(spark, data_dir, CIRCUITS).accepted(CIRCUITS)
    changes = compute_change_set(
        read_table(spark, data_dir, CIRCUIT_MASTER),
        accepted_df,
        CIRCUITS.key,
        ["arrival_seq"],
    )
    return create_warehouse(spark, data_dir).full_refresh(CIRCUIT_CHANGES, changes)


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the raw feeds to show what cleaning they need."""
    return monitoring.profile_columns(read_feeds(spark, data_dir, FEEDS))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in value distributions between each circuit delivery and the previous one."""
    return monitoring.delivery_drift(
        read_table(spark, data_dir, CIRCUIT_FEED), monitoring.STABLE_CIRCUIT_COLUMNS
    )


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row-level audit's failure rate per delivery, flagging rates above twice the weekly baseline."""
    return monitoring.error_rate_spikes(
        read_feeds(spark, data_dir, [CIRCUITS, CORES, CUSTOMERS])
    )
