"""Recovery drills: inject a failure at a critical point, restart the job from persisted state, and count stored rows.

Run these to validate a new file system or object store before using it for the daily cycle.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from portledger.operators.cleaning import union_by_name
from portledger.plans.cycle import run_cycle
from portledger.plans.feeds import CORES
from portledger.queries.common import RUN_DATE, create_warehouse, read_feeds
from portledger.sources.warehouse import Step, Warehouse
from portledger.streaming.loads import load_job
from portledger.streaming.replay import StagedDeliveries
from portledger.tables import (
    ARCHIVES,
    CIRCUIT_ARCHIVE,
    ERROR_LOG,
    MASTERS,
    REPORT,
    REPORT_HISTORY,
    Table,
)


class DrillStop(Exception):
    """Raised deliberately by a recovery drill to simulate a crash."""


class _FailBeforeCoreMasterWarehouse(Warehouse):
    """Fails on the core master write, after the core load has written its archive and error log."""

    def new_folder(self, table: Table, prefix: str) -> str:
        if table.name == CORES.master.name:
            raise DrillStop
        return super().new_folder(table, prefix)


class _FailAfterCommitWarehouse(Warehouse):
    """Fails after a transaction commits, before the stream can mark the batch as complete in its checkpoint."""

    def commit(self, transaction: Step) -> None:
        super().commit(transaction)
        raise DrillStop


def daily_cycle_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return row counts per table after a cycle fails during the core load, is resumed, and is then rerun."""
    warehouse = create_warehouse(spark, data_dir, *MASTERS, CIRCUIT_ARCHIVE)
    with suppress(DrillStop):
        run_cycle(
            _FailBeforeCoreMasterWarehouse(spark, warehouse.root), data_dir, run_date
        )
    if warehouse.holds(REPORT):
        raise RuntimeError("The drill did not stop the cycle")
    run_cycle(Warehouse(spark, warehouse.root), data_dir, run_date)
    run_cycle(Warehouse(spark, warehouse.root), data_dir, run_date)
    return union_by_name(
        warehouse.read(table).agg(
            lit(table.name).alias("stored_table"), count("*").alias("row_count")
        )
        for table in (*MASTERS, *ARCHIVES, ERROR_LOG, REPORT, REPORT_HISTORY)
    )


def drain_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log entries per audit and archived rows after a core stream fails on its first delivery and is resumed."""
    warehouse = create_warehouse(spark, data_dir)
    job = load_job(CORES)
    with StagedDeliveries(spark, read_feeds(spark, data_dir, [CORES])) as staged:
        staged.deliver(staged.dates[:1])
        try:
            job.drain(_FailAfterCommitWarehouse(spark, warehouse.root), staged.inbox)
        except StreamingQueryException as exc:
            if DrillStop.__name__ not in str(exc):
                raise
        else:
            if staged.dates:
                raise RuntimeError("The drill did not stop the stream")
        staged.deliver(staged.dates[1:])
        job.drain(Warehouse(spark, warehouse.root), staged.inbox)

    row_count = count("*").alias("stored_rows")
    log_by_audit = warehouse.read(ERROR_LOG).groupBy(col("remarks").alias("item"))
    archive_count_df = warehouse.read(CORES.archive).agg(
        lit("archive").alias("item"), row_count
    )
    return union_by_name(
        [
            log_by_audit.agg(row_count, F.sum("occurrences").alias("occurrences")),
            archive_count_df,
        ]
    )
