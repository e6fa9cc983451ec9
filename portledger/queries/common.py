"""Shared query helpers: the default run date, and warehouses seeded from a directory of tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from portledger.operators.cleaning import union_by_name
from portledger.plans.feeds import Feed
from portledger.plans.loads import Loads
from portledger.sources.parquet import get_delivery_dates, read_table, table_path
from portledger.sources.scratch import create_scratch_folder
from portledger.sources.warehouse import Warehouse
from portledger.tables import Table

# A fixed default keeps results reproducible. Queries that depend on the date take it as an argument.
RUN_DATE = date(2024, 1, 31)


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch folder, seeded with the given tables from ``data_dir``."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
    if seed_tables:
        warehouse.adopt({table: table_path(data_dir, table) for table in seed_tables})
    return warehouse


def stored_rows(
    warehouse: Warehouse, tables: Iterable[Table], without: Iterable[str] = ()
) -> DataFrame:
    """Union the tables into a common schema: ``stored_table``, ``content`` (concatenated values) and ``updated``."""

    def serialize_table(table: Table) -> DataFrame:
        value_exprs = [
            f"coalesce(string({name}), '<null>')"
            for name in table.columns
            if name not in ("updated", *without)
        ]
        updated = (
            col("updated")
            if "updated" in table.types
            else lit(None).cast("timestamp_ntz")
        )
        return warehouse.read(table).select(
            lit(table.name), expr(f"concat_ws('|', {', '.join(value_exprs)})"), updated
        )

    return union_by_name(
        serialize_table(table).toDF("stored_table", "content", "updated")
        for table in tables
    )


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed]
) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.table) for feed in feeds}


def load_single_batch(spark: SparkSession, data_dir: str, *feeds: Feed) -> Loads:
    """Apply each feed in ``data_dir`` to its master as a single batch, without persisting the results."""
    return Loads.on_date(
        partial(read_table, spark, data_dir),
        read_feeds(spark, data_dir, feeds),
        RUN_DATE,
    )


def load_daily_batches(spark: SparkSession, data_dir: str, *feeds: Feed) -> Loads:
    """Apply each feed in ``data_dir`` to its master in one batch per delivery date, without persisting the results."""
    raw_feeds = read_feeds(spark, data_dir, feeds)
    return Loads.by_delivery(
        partial(read_table, spark, data_dir),
        raw_feeds,
        get_delivery_dates(*raw_feeds.values()),
    )
