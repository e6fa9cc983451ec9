"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from portledger.llm.documents import utf8_bytes
from portledger.sources.files import OutputFolder
from portledger.sources.scratch import get_shared_folder

SLICE_BYTES = 2**20
# Per-row overhead added to the payload size. It bounds the number of empty strings in a slice.
_ROW_OVERHEAD_BYTES = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], pa.Array]


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers, and cap the Arrow batch size unless it is already configured.

    Batches are held off-heap, with several copies on both the JVM and Python sides, and Spark's default is 64 MB each.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    archive = BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = OutputFolder(spark, get_shared_folder(spark), "portledger-code")
    folder.publish(f"{folder.name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{folder.name}.zip")


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``limit`` bytes. A text that exceeds the limit gets its own slice."""
    offsets = np.append(
        0,
        np.cumsum(
            pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
        ),
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + limit, side="right") - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def map_column(
    spark: SparkSession,
    column: Column,
    batch_fn: BatchFunction,
    result_type: str,
    split_fn: Callable[[pa.Array], Iterable[pa.Array]] | None = None,
) -> Column:
    """Apply ``batch_fn`` to Arrow batches of ``column``, first splitting each batch with ``split_fn`` if given.

    ``batch_fn`` is broadcast, so each worker loads its model once and reuses its caches across tasks. The size of
    every model in this package is fixed by its parameters or its vocabulary file.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_fn.value, split_fn(batch) if split_fn else [batch])

    # Mark the UDF nondeterministic, or Spark re-evaluates it for each filter or function that uses its result.
    return map_batches.asNondeterministic()(column)


def map_texts(
    spark: SparkSession, text_column: str, batch_fn: BatchFunction, result_type: str
) -> Column:
    """Apply ``map_column`` to a text column. ``batch_fn`` receives non-null UTF-8 bytes in similarly sized slices."""
    return map_column(
        spark, utf8_bytes(text_column), batch_fn, result_type, byte_slices
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and offsets: the start of each value, then the end of the last."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets (zero-copy). Inverse of ``binary_to_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
