"""Queries for report publishing, the daily cycle, backfill and point-in-time restore."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from portledger.operators.cleaning import union_by_name
from portledger.plans import backfill
from portledger.plans.cycle import run_cycle, run_jobs, run_load, run_report
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS
from portledger.plans.loads import store_errors, store_masters
from portledger.plans.report_periods import REPORT_PERIODS, compact_reports
from portledger.plans.restore import restore_circuit_master
from portledger.queries.common import (
    RUN_DATE,
    load_daily_batches,
    create_warehouse,
    read_feeds,
    stored_rows,
)
from portledger.session import run_concurrently
from portledger.sources.parquet import read_table
from portledger.sources.warehouse import Warehouse
from portledger.tables import (
    ARCHIVES,
    CIRCUIT_ARCHIVE,
    CIRCUIT_MASTER,
    ERROR_LOG,
    GEOGRAPHY,
    MASTERS,
    REPORT,
    REPORT_HISTORY,
    Table,
)

RESTORE_POINT = datetime(2024, 1, 15)


def build_epe_detail(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the circuit report (device, cabling, customer, geography and fault) from the current master tables."""
    warehouse = create_warehouse(spark, data_dir, *MASTERS)
    run_report(warehouse, read_table(spark, data_dir, GEOGRAPHY), run_date)
    return warehouse.read(REPORT)


def snapshot_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report and its history after publishing on two consecutive days, with a device load in between."""
    warehouse = create_warehouse(spark, data_dir, *MASTERS)
    geography = read_table(spark, data_dir, GEOGRAPHY)
    run_report(warehouse, geography, run_date - timedelta(days=1))
    run_load(
        warehouse,
        DEVICES,
        read_table(spark, data_dir, DEVICES.table),
        run_date,
        [store_masters],
    )
    run_report(warehouse, geography, run_date)
    tables = {"history": REPORT_HISTORY, "report": REPORT}
    return union_by_name(
        warehouse.read(table).select(lit(name).alias("stored_in"), "*")
        for name, table in tables.items()
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a full daily cycle, from the raw feeds through all four loads, and return the published report."""
    warehouse = create_warehouse(spark, data_dir, *MASTERS, CIRCUIT_ARCHIVE)
    run_cycle(warehouse, data_dir, run_date)
    return warehouse.read(REPORT)


def daily_cycle_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error log of one daily cycle. Only the circuit master is merged, as no other master affects it."""
    warehouse = create_warehouse(spark, data_dir, CIRCUIT_MASTER)
    raw_feeds = read_feeds(spark, data_dir, FEEDS)
    independent_loads = {
        CIRCUITS: [store_masters, store_errors],
        CUSTOMERS: [store_errors],
        CORES: [store_errors],
    }
    run_concurrently(
        spark,
        *[
            partial(run_load, warehouse, feed, raw_feeds[feed], RUN_DATE, outputs)
            for feed, outputs in independent_loads.items()
        ],
    )
    run_load(warehouse, DEVICES, raw_feeds[DEVICES], RUN_DATE, [store_errors])
    return warehouse.read(ERROR_LOG).drop("run_date")


def same_day_rerun(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all stored rows after two same-day cycles: 06:00 loads earlier deliveries, and 18:00 loads the rest."""

    def read_staging_table(is_morning: bool, table: Table) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return (
            df
            if table is GEOGRAPHY
            else df.filter((col("delivery_date") < run_date) == is_morning)
        )

    warehouse = create_warehouse(spark, data_dir, *MASTERS, CIRCUIT_ARCHIVE)
    for hour in (6, 18):
        run_jobs(
            Warehouse(spark, warehouse.root),
            partial(read_staging_table, hour < 12),
            datetime.combine(run_date, time(hour)),
        )
    return stored_rows(
        warehouse,
        [*MASTERS, *ARCHIVES, ERROR_LOG, REPORT, REPORT_HISTORY],
        without=["run_date"],
    )


def compact_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily reports of all delivery dates into validity periods (SCD Type 2) and store the result."""
    loads = load_daily_batches(spark, data_dir, *FEEDS)
    reports = backfill.build_daily_reports(
        loads, read_table(spark, data_dir, GEOGRAPHY)
    )
    return create_warehouse(spark, data_dir).full_refresh(
        REPORT_PERIODS, compact_reports(reports, loads.run_dates)
    )


def backfill_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every delivery date and count the stored report rows per run date and fault code."""
    warehouse = create_warehouse(spark, data_dir, *MASTERS, CIRCUIT_ARCHIVE)
    backfill.run_backfill(
        warehouse,
        read_feeds(spark, data_dir, FEEDS),
        read_table(spark, data_dir, GEOGRAPHY),
    )
    reports = warehouse.read(REPORT_HISTORY).unionByName(warehouse.read(REPORT))
    return reports.groupBy(
        col("updated").cast("date").alias("run_date"), "remark_code"
    ).agg(
        count("*").alias("report_rows"),
        count("core_no").alias("with_cores"),
        count("customer_account").alias("with_customer"),
        count("zone_code").alias("with_zone"),
    )


def backfill_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the error log as if one cycle had run per delivery date."""
    warehouse = create_warehouse(spark, data_dir, CIRCUIT_MASTER)
    backfill.backfill_error_log(warehouse, read_feeds(spark, data_dir, FEEDS))
    return warehouse.read(ERROR_LOG)


def restore_master_from_history(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore the circuit master to a point in time, using only the raw archive."""
    return restore_circuit_master(
        create_warehouse(spark, data_dir, CIRCUIT_ARCHIVE), as_of
    )
