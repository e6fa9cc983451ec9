"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's 64-bit hash key to a bucket, a Parquet folder of distinct texts.
A bucket that would overflow is split on the next bit, and the directory doubles when its global depth is too small.
Each bucket covers a key range and is processed by a single task, which chains texts by key and compares their bytes,
so a hash collision never merges different texts. Incremental batches rewrite only the affected buckets.

Duplicates are combined map-side to limit skew: a very frequent text is shuffled about once per input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, shiftrightunsigned, xxhash64

from portledger.llm.batches import prepare_workers
from portledger.llm.documents import filter_kept_documents, sha256, utf8_bytes
from portledger.sources.files import Folder, OutputFolder
from portledger.sources.journal import Journal, JournalEntry
from portledger.sources.parquet import empty_table, read_with_schema
from portledger.sources.scratch import save, create_scratch_folder, scratch_scope
from portledger.sources.warehouse import ConflictError
from portledger.tables import Table

BUCKET_BYTES = 32 * 2**20
INITIAL_DEPTH = 4
# Caps the directory, which is sent to every task, at 16 MB. Past this depth, buckets grow and tasks stream them.
MAX_DEPTH = 22
# Bucket loads are computed this many bits deeper than the directory, so one aggregation covers that many doublings.
_LOOKAHEAD_DEPTH = 6
_ENTRY_OVERHEAD_BYTES = 48
_OUTPUT_BATCH_BYTES = 4 * 2**20

_ENTRY_SCHEMA = pa.schema(
    {"key": pa.int64(), "text": pa.binary()}
    | dict.fromkeys(
        ["size", "keep_id", "group_size", "chain_length", "bucket"], pa.int64()
    )
)
_ENTRIES = Table(
    "entries",
    {
        name: "binary" if name == "text" else "bigint"
        for name in _ENTRY_SCHEMA.names[:-1]
    },
)


class BucketDirectory:
    """Hash buckets in key order, each identified by a key bit prefix whose length is the bucket's local depth."""

    def __init__(self, prefixes: Iterable[str] = ()):
        self.prefixes = sorted(prefixes) or [
            f"{i:0{INITIAL_DEPTH}b}" for i in range(2**INITIAL_DEPTH)
        ]
        self.depth = max(map(len, self.prefixes))

    def slots(self) -> np.ndarray:
        """Return the bucket index for each value of the leading ``depth`` bits."""
        widths = [2 ** (self.depth - len(prefix)) for prefix in self.prefixes]
        return np.repeat(np.arange(len(widths), dtype=np.int32), widths)

    def split(self, loads: np.ndarray, capacity: int) -> BucketDirectory:
        """Split buckets until they fit ``capacity`` or reach the depth of ``loads`` (bytes per key prefix)."""
        depth = len(loads).bit_length() - 1
        cumulative = np.append(0, np.cumsum(loads))

        def split_prefix(prefix: str) -> list[str]:
            width = 2 ** (depth - len(prefix))
            start = int(prefix, 2) * width
            is_leaf = (
                width == 1 or cumulative[start + width] - cumulative[start] <= capacity
            )
            return (
                [prefix]
                if is_leaf
                else split_prefix(prefix + "0") + split_prefix(prefix + "1")
            )

        return BucketDirectory(
            leaf for prefix in self.prefixes for leaf in split_prefix(prefix)
        )


def _select_texts_to_buffer(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the texts to buffer for combining with later batches.

    Selects the most frequent texts and the most recent long ones, whose duplicates rarely share a batch. Each category
    is limited to a few megabytes, or to four texts if those are larger.
    """
    most_frequent = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]
    recent_long = np.flatnonzero((counts == 1) & (sizes > _OUTPUT_BATCH_BYTES // 16))[
        ::-1
    ]
    buffer_mask = np.zeros(len(sizes), bool)
    for ranked in (most_frequent, recent_long):
        buffer_mask[ranked] = (
            np.cumsum(sizes[ranked].clip(max=_OUTPUT_BATCH_BYTES // 4))
            <= _OUTPUT_BATCH_BYTES
        )
    return buffer_mask


def _combine_and_assign_buckets(
    slots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates across each batch and the texts buffered from earlier ones, and add the ``bucket`` column."""
    shift = np.uint64(65 - len(slots).bit_length())
    buffer = _ENTRY_SCHEMA.empty_table()
    for batch in batches:
        bucketed = pa.table(
            [*batch.columns, slots[batch["key"].to_numpy().view(np.uint64) >> shift]],
            schema=buffer.schema,
        )
        grouped = pa.concat_tables([buffer, bucketed]).group_by(
            ["key", "text", "size"], use_threads=False
        )
        combined = grouped.aggregate(
            [
                ("keep_id", "max"),
                ("group_size", "sum"),
                ("chain_length", "max"),
                ("bucket", "max"),
            ]
        )
        entries = combined.rename_columns(buffer.schema.names)
        buffer_mask = _select_texts_to_buffer(
            entries["size"].to_numpy(), entries["group_size"].to_numpy()
        )
        buffer = entries.filter(buffer_mask)
        yield from entries.filter(~buffer_mask).to_batches()
    yield from buffer.to_batches()


def _merge_collision_chain(entries: Iterable[dict]) -> list[dict]:
    """Merge the entries of a single hash key whose texts are byte-identical."""
    chain: list[dict] = []
    for entry in entries:
        existing = next((node for node in chain if node["text"] == entry["text"]), None)
        if existing is None:
            chain.append(entry)
        else:
            existing["group_size"] += entry["group_size"]
            existing["keep_id"] = max(
                {existing["keep_id"], entry["keep_id"]} - {None}, default=None
            )
    return [node | {"chain_length": len(chain)} for node in chain]


def _merge_sorted_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted entries, keeping only one collision chain and a few megabytes of output in memory."""
    entries = (entry for batch in batches for entry in batch.to_pylist())
    buffer, buffer_bytes = [], 0
    for _, key_entries in groupby(entries, itemgetter("key")):
        chain = _merge_collision_chain(key_entries)
        buffer += chain
        buffer_bytes += sum(node["size"] for node in chain)
        if buffer_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)


class TextIndex:
    """Persistent index of the distinct texts in all added batches, stored under ``root``.

    Always use the same ``key`` function for a given index. Buckets are written to new folders and become visible only
    when the directory that lists them is committed, so an interrupted ``add`` leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_bytes: int = BUCKET_BYTES,
        key: Callable[[Column], Column] = xxhash64,
    ):
        self.spark = spark
        self.root = str(root)
        self.bucket_bytes = bucket_bytes
        self._key = key
        self._journal = Journal(Folder(spark, f"{root}/directory"))

    def buckets(self) -> dict[str, list[str]]:
        """Return each bucket's folder, keyed by prefix. Empty buckets have no folder."""
        return self._journal.latest().tables

    def add(
        self,
        docs: DataFrame,
        batch_id: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Index the documents, unless ``batch_id`` is already committed, and check each against the full index.

        Returns the same columns as ``find_exact_duplicates``.
        """
        rows = docs.select(
            col(id_column).cast("long").alias("doc_id"),
            utf8_bytes(text_column).alias("text"),
        )
        size = length("text").cast("long") + _ENTRY_OVERHEAD_BYTES
        rows = rows.withColumns(
            {"key": self._key(col("text")), "size": size, "text_sha256": sha256("text")}
        )
        keys = save(rows.drop("text"))
        if batch_id not in (state := self._journal.latest()).finished:
            self._publish(state, batch_id, self._insert(state.tables, rows, keys))

        entries = self._read(self.buckets().values()).drop("size")
        # Texts sharing a key were compared on insert, so keys without collisions can be joined on the key alone.
        matched = keys.join(entries.filter("chain_length = 1").drop("text"), "key")
        if not (collisions := entries.filter("chain_length > 1")).isEmpty():
            matched = matched.unionByName(
                rows.join(save(collisions), ["key", "text"]).drop("text")
            )
        return matched.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    def _insert(
        self, folders: dict[str, list[str]], rows: DataFrame, keys: DataFrame
    ) -> dict[str, list[str]]:
        """Rewrite the buckets affected by ``rows`` and return the folders of all buckets."""
        directory = BucketDirectory(folders)
        affected_buckets = (
            directory.slots()[self._loads(keys, directory.depth) > 0] if folders else []
        )
        existing = self._read(
            folders[directory.prefixes[bucket]] for bucket in set(affected_buckets)
        )
        directory = self._make_room(
            directory, keys.select("key", "size").union(existing.select("key", "size"))
        )

        prepare_workers(self.spark)
        schema = f"{_ENTRIES.schema}, bucket bigint"
        target = OutputFolder(self.spark, self.root, "buckets")
        incoming = rows.selectExpr(
            "key",
            "text",
            "size",
            "doc_id AS keep_id",
            "1L AS group_size",
            "1L AS chain_length",
        )
        bucketed = incoming.unionByName(existing).mapInArrow(
            partial(_combine_and_assign_buckets, directory.slots()), schema
        )
        partitioned = bucketed.repartitionById(
            len(directory.prefixes), col("bucket").cast("int")
        ).sortWithinPartitions("key")
        partitioned.mapInArrow(_merge_sorted_entries, schema).write.partitionBy(
            "bucket"
        ).parquet(target.path)

        written = {
            directory.prefixes[int(name.split("=")[1])]: [f"{target.name}/{name}"]
            for name in target.names()
        }
        return {
            prefix: written.get(prefix) or folders.get(prefix, [])
            for prefix in directory.prefixes
        }

    def _make_room(
        self, directory: BucketDirectory, entries: DataFrame
    ) -> BucketDirectory:
        while directory.depth < MAX_DEPTH:
            depth = min(directory.depth + _LOOKAHEAD_DEPTH, MAX_DEPTH)
            directory = directory.split(self._loads(entries, depth), self.bucket_bytes)
            if directory.depth < depth:
                break
        return directory

    def _loads(self, entries: DataFrame, depth: int) -> np.ndarray:
        """Return the bytes of distinct texts per key prefix.

        Each text's size is capped at a quarter of a bucket, because splitting cannot help with one oversized text.
        """
        load = F.sum(least("size", lit(max(self.bucket_bytes // 4, 1)))).alias("load")
        by_prefix = (
            entries.select("key", "size")
            .distinct()
            .groupBy(shiftrightunsigned("key", 64 - depth))
        )
        prefixes, totals = by_prefix.agg(load).toArrow().columns
        loads = np.zeros(2**depth, np.int64)
        loads[prefixes.to_numpy()] = totals.to_numpy()
        return loads

    def _read(self, buckets: Iterable[list[str]]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folders in buckets for folder in folders]
        return (
            read_with_schema(self.spark, _ENTRIES, *paths)
            if paths
            else empty_table(self.spark, _ENTRIES)
        )

    def _publish(
        self, base_entry: JournalEntry, batch_id: str, folders: dict[str, list[str]]
    ) -> None:
        def apply_update(latest: JournalEntry) -> None:
            if latest.number != base_entry.number:
                raise ConflictError(f"Another batch was added to {self.root} meanwhile")
            latest.tables = folders
            latest.finished.append(batch_id)

        self._journal.add(apply_update)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Among identical texts, the document with the largest integer id is kept. Null text is treated as empty, and null ids
    rank lowest. Rows with the same id and text each count towards ``group_size`` and get the same ``kept`` flag.

    Each bucket maps to one task and one folder. Tasks stream their buckets, so increase ``bucket_bytes`` for inputs of
    many terabytes.
    """
    output_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        index = TextIndex(
            docs.sparkSession,
            create_scratch_folder(docs.sparkSession, "index").path,
            bucket_bytes,
        )
        return save(index.add(docs, "all", id_column, text_column), output_folder)


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, as selected by ``find_exact_duplicates``."""
    return filter_kept_documents(
        docs,
        find_exact_duplicates(docs, id_column, text_column, bucket_bytes),
        id_column,
        text_column,
    )
