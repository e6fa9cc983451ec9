"""Intermediate tables materialized in the cluster's shared folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, expr

from portledger.sources.files import OutputFolder, zstd_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE: ContextVar[list[OutputFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured, except in local mode, which uses a temp dir."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str = "rows") -> OutputFolder:
    """Allocate a unique path in the shared folder. It is deleted when the innermost ``scratch_scope``, if any, exits."""
    folder = OutputFolder(spark, get_shared_folder(spark), f"portledger-{purpose}")
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Write out any results that depend on them first."""
    folders: list[OutputFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def save(
    rows: DataFrame, folder: OutputFolder | None = None, compact: bool = False
) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage by writing them to a scratch folder and reading them back.

    Unlike a checkpoint, a Parquet table gives Spark accurate size statistics and allows column pruning downstream.
    ``compact`` uses slower but stronger compression, for feed-sized tables.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark)).path
    (zstd_writer(rows) if compact else rows.write).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_and_test(
    rows: DataFrame, condition: str = "true", folder: OutputFolder | None = None
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and also return whether any row matches ``condition``, observed during the same write."""
    observation = Observation()
    saved_df = save(
        rows.observe(observation, bool_or(expr(condition)).alias("any")), folder
    )
    return saved_df, bool(observation.get.get("any"))
