"""Parquet I/O for tables and feed deliveries. Reads always use the declared schema."""

from __future__ import annotations

from datetime import date
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from portledger.operators.cleaning import union_by_name
from portledger.sources.files import Folder, zstd_writer
from portledger.tables import Table

_MIN_BYTES_PER_TASK = 4 << 20


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{table.name}.parquet"


def read_with_schema(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read exactly the declared columns, in order. These may include partition columns such as ``delivery_date``."""
    df = spark.read.schema(table.schema).parquet(*paths)
    return df if df.columns == table.columns else df.selectExpr(*table.columns)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    return read_with_schema(spark, table, table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def with_origin_hash(rows: DataFrame) -> DataFrame:
    """Add ``origin`` to rows read from files: a hash of file path and row index that distinguishes exact duplicates.

    Unlike a generated ID, it is deterministic across scans and task retries.
    """
    return rows.withColumn(
        "origin", xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def coalesce_small_files(rows: DataFrame) -> DataFrame:
    """Coalesce input read from a few small files, which Spark spreads over all cores. Other input is unchanged.

    A partitioned write creates one file per task and partition, so a small batch could otherwise produce hundreds.
    """
    spark, total_bytes = rows.sparkSession, 0
    threshold_bytes = _MIN_BYTES_PER_TASK * spark.sparkContext.defaultParallelism
    for uri in rows.inputFiles():
        total_bytes += Folder(spark, unquote(uri)).size
        if total_bytes >= threshold_bytes:
            return rows
    return (
        rows.coalesce(ceil(total_bytes / _MIN_BYTES_PER_TASK)) if total_bytes else rows
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def scan_feed(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read all deliveries under ``path``. Columns resolve by name; missing ones are null and extra ones are ignored."""
    return (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_feed(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream the deliveries under ``path``, resolving columns like ``scan_feed``. Creates the folder if missing."""
    Folder(spark, path).create()
    # By default, Spark skips files more than a week older than the newest one it has seen.
    return (
        spark.readStream.schema(table.schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(path)
    )


def write_deliveries(rows: DataFrame, path: str) -> None:
    """Append feed rows to ``path``, partitioned by delivery date."""
    writer = zstd_writer(rows.withColumn("delivery", col("delivery_date")))
    writer.partitionBy("delivery").mode("append").parquet(path)


def list_delivery_folders(spark: SparkSession, path: str) -> dict[date, str]:
    """Return the partition folders that ``write_deliveries`` created under ``path``, keyed by date."""
    return {
        date.fromisoformat(name.removeprefix("delivery=")): name
        for name in Folder(spark, path).names()
    }


def get_delivery_dates(*feeds: DataFrame) -> list[date]:
    """Return the distinct delivery dates of all feeds, ascending. Safe to collect, as there is one row per date."""
    dates_df = union_by_name(feed.select("delivery_date") for feed in feeds).distinct()
    return sorted(row.delivery_date for row in dates_df.collect())
