"""Queries over the feeds' change history, which the master tables do not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import history
from portledger.operators.cleaning import union_by_name
from portledger.plans.feeds import CUSTOMERS, DEVICES
from portledger.queries.common import load_daily_batches, create_warehouse
from portledger.sources.parquet import read_tables
from portledger.tables import CIRCUIT_ARCHIVE, CIRCUIT_FEED, CIRCUIT_MASTER, DEVICE_FEED


def circuit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each line from the raw archive and feed."""
    versions = history.build_line_versions(
        *read_tables(spark, data_dir, CIRCUIT_ARCHIVE, CIRCUIT_FEED)
    )
    return create_warehouse(spark, data_dir).full_refresh(
        history.LINE_VERSIONS, versions
    )


def circuit_device_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw circuit row to the device record in effect at the circuit's update time (as-of join)."""
    return history.join_device_as_of(
        *read_tables(spark, data_dir, CIRCUIT_FEED, DEVICE_FEED)
    )


def out_of_order_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order customer rows that overwrite newer data during daily loads."""
    return history.find_out_of_order_overwrites(
        load_daily_batches(spark, data_dir, CUSTOMERS)
    )


def stale_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices and customers that remain in the master tables although their latest feed row is inactive."""
    return union_by_name(
        history.find_stale_rows(
            feed, *read_tables(spark, data_dir, feed.table, feed.master)
        )
        for feed in (DEVICES, CUSTOMERS)
    )


def superseded_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master circuits that were superseded when their line moved to another port."""
    return history.find_superseded_circuits(
        *read_tables(spark, data_dir, CIRCUIT_FEED, CIRCUIT_MASTER)
    )
