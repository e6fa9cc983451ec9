"""Read and write bucketed (hash-partitioned) Parquet directories, so joins on the bucket columns avoid a shuffle.

Spark only supports bucketing through its catalog, so the directory is temporarily registered under a unique table
name while it is written or resolved. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from portledger.sources.files import zstd_writer


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"portledger_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, uri: str, bucket_columns: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory as bucketed Parquet.

    Input already hash-partitioned on ``bucket_columns`` into ``num_buckets`` partitions produces one file per bucket.
    Files are sorted by the last column (the key itself, not its hash) because adjacent similar rows compress better.
    """
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            zstd_writer(df)
            .bucketBy(num_buckets, *bucket_columns)
            .sortBy(bucket_columns[-1])
        )
        writer.saveAsTable(table_name, format="parquet", path=uri)


def read_bucketed(
    spark: SparkSession,
    uri: str,
    schema: str,
    bucket_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    with _temp_table_name(spark) as table_name:
        location = uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(bucket_columns)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
