"""Streaming queries. Each replays the feed tables through its job, including a restart and a duplicate delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS
from portledger.queries.common import create_warehouse, read_feeds, stored_rows
from portledger.sources.parquet import read_table
from portledger.sources.warehouse import Warehouse
from portledger.streaming.circuit_moves import CIRCUIT_MOVES, CIRCUIT_MOVES_JOB
from portledger.streaming.core_match import CORE_MATCH_JOB, core_matches
from portledger.streaming.core_quality import CORE_QUALITY, CORE_QUALITY_JOB
from portledger.streaming.deliveries import StreamJob
from portledger.streaming.early_cores import EARLY_CORES_JOB, early_cores
from portledger.streaming.loads import load_job
from portledger.streaming.replay import replay
from portledger.streaming.report_upkeep import (
    rebuild_live_report,
    incremental_report_job,
)
from portledger.tables import (
    ARCHIVES,
    CIRCUIT_ARCHIVE,
    CIRCUIT_MASTER,
    CORE_MASTER,
    CUSTOMER_MASTER,
    DEVICE_MASTER,
    ERROR_LOG,
    GEOGRAPHY,
    LIVE_REPORT,
    MASTERS,
    Table,
)


def _after(
    job: StreamJob, spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    warehouse = create_warehouse(spark, data_dir, *seed_tables)
    replay(job, warehouse, read_feeds(spark, data_dir, job.reads))
    return warehouse


def drain_upe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in order and return the circuit master. Keys keep the casing they were first stored with."""
    return _after(
        load_job(CIRCUITS), spark, data_dir, CIRCUIT_MASTER, CIRCUIT_ARCHIVE
    ).read(CIRCUIT_MASTER)


def drain_epe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in order and return the device master. Names are ambiguous only within a delivery."""
    return _after(
        load_job(DEVICES), spark, data_dir, DEVICE_MASTER, CIRCUIT_MASTER
    ).read(DEVICE_MASTER)


def drain_flash_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in order against a static device master and return the cable-core master."""
    return _after(load_job(CORES), spark, data_dir, CORE_MASTER, DEVICE_MASTER).read(
        CORE_MASTER
    )


def drain_customer_profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in order and return the customer master."""
    return _after(load_job(CUSTOMERS), spark, data_dir, CUSTOMER_MASTER).read(
        CUSTOMER_MASTER
    )


def drain_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds in one stream and return the core master. Cores match devices as of their delivery date."""
    return _after(load_job(*FEEDS), spark, data_dir, *MASTERS, CIRCUIT_ARCHIVE).read(
        CORE_MASTER
    )


def drain_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds in one stream and return every row of the masters, archives and dated error log."""
    warehouse = _after(load_job(*FEEDS), spark, data_dir, *MASTERS, CIRCUIT_ARCHIVE)
    return stored_rows(warehouse, [*MASTERS, *ARCHIVES, ERROR_LOG])


def stream_report_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live report after all deliveries, updated incrementally by rebuilding only the affected rows."""
    warehouse = create_warehouse(spark, data_dir, *MASTERS)
    geography = read_table(spark, data_dir, GEOGRAPHY)
    rebuild_live_report(warehouse, geography)
    replay(
        incremental_report_job(geography), warehouse, read_feeds(spark, data_dir, FEEDS)
    )
    return warehouse.read(LIVE_REPORT)


def stream_park_early_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core rows that arrived before their device, with the dates they were buffered and released."""
    return early_cores(_after(EARLY_CORES_JOB, spark, data_dir, DEVICE_MASTER))


def stream_circuit_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each circuit row whose port differs from the previous row for the same line."""
    return _after(CIRCUIT_MOVES_JOB, spark, data_dir).read(CIRCUIT_MOVES)


def stream_core_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all core rows and those with an invalid shelf, slot or port, per hourly event-time window."""
    return _after(CORE_QUALITY_JOB, spark, data_dir).read(CORE_QUALITY)


def stream_circuit_core_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each circuit row, return the count and earliest date of core rows delivered for its port within two days."""
    return core_matches(_after(CORE_MATCH_JOB, spark, data_dir))
