"""Queries for the four feed loads, each processing its entire feed as a single batch.

A ``*_main`` query runs the complete load (merge, error log, archive, purge) and returns the stored master table. The
``*_errors`` and ``*_history`` queries write and return only the error log or the archive, respectively.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portledger.plans.cycle import run_load
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, Feed
from portledger.plans.loads import store_archives, store_errors
from portledger.queries.common import RUN_DATE, create_warehouse
from portledger.sources.parquet import read_table
from portledger.tables import (
    CIRCUIT_ARCHIVE,
    CIRCUIT_MASTER,
    DEVICE_MASTER,
    ERROR_LOG,
    Table,
)


def _load_master(
    spark: SparkSession, data_dir: str, run_date: date, feed: Feed, *seed_tables: Table
) -> DataFrame:
    warehouse = create_warehouse(spark, data_dir, feed.master, *seed_tables)
    run_load(warehouse, feed, read_table(spark, data_dir, feed.table), run_date)
    return warehouse.read(feed.master)


def _load_error_log(
    spark: SparkSession, data_dir: str, feed: Feed, *seed_tables: Table
) -> DataFrame:
    warehouse = create_warehouse(spark, data_dir, *seed_tables)
    run_load(
        warehouse,
        feed,
        read_table(spark, data_dir, feed.table),
        RUN_DATE,
        [store_errors],
    )
    return warehouse.read(ERROR_LOG).drop("run_date")


def _load_archive(
    spark: SparkSession, data_dir: str, run_date: date, feed: Feed, *seed_tables: Table
) -> DataFrame:
    warehouse = create_warehouse(spark, data_dir, *seed_tables)
    run_load(
        warehouse,
        feed,
        read_table(spark, data_dir, feed.table),
        run_date,
        [store_archives],
    )
    return warehouse.read(feed.archive)


def load_upe_main(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load and return the circuit master, upserting the first valid row to arrive for each key."""
    return _load_master(spark, data_dir, run_date, CIRCUITS, CIRCUIT_ARCHIVE)


def load_upe_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the circuit rows that fail each of the nine audits."""
    return _load_error_log(spark, data_dir, CIRCUITS)


def load_upe_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the raw circuit feed to the existing archive and return the archive, with 60-day retention."""
    return _load_archive(spark, data_dir, run_date, CIRCUITS, CIRCUIT_ARCHIVE)


def load_epe_main(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load and return the device master, rejecting all rows with a duplicated device name."""
    return _load_master(spark, data_dir, run_date, DEVICES, CIRCUIT_MASTER)


def load_epe_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted devices without a name or IP address, and devices in use that are missing from the feed."""
    return _load_error_log(spark, data_dir, DEVICES, CIRCUIT_MASTER)


def load_epe_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the raw device feed and return the archive, with 7-day retention."""
    return _load_archive(spark, data_dir, run_date, DEVICES)


def load_flash_main(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load and return the cable-core master, accepting only cores that terminate on a known device."""
    return _load_master(spark, data_dir, run_date, CORES, DEVICE_MASTER)


def load_flash_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core rows whose shelf, slot or port is non-numeric or a placeholder."""
    return _load_error_log(spark, data_dir, CORES)


def load_flash_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the raw cable-core feed and return the archive, with 28-day retention."""
    return _load_archive(spark, data_dir, run_date, CORES)


def load_customer_profile_main(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load and return the customer master, accepting only active profiles with a well-formed service ID."""
    return _load_master(spark, data_dir, run_date, CUSTOMERS)


def load_customer_profile_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer rows that fail each of the six audits."""
    return _load_error_log(spark, data_dir, CUSTOMERS)


def load_customer_profile_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the raw customer feed and return the archive, with 7-day retention."""
    return _load_archive(spark, data_dir, run_date, CUSTOMERS)
