"""Transactional table storage: plain Parquet folders, plus a journal that tracks which of them are committed.

A step writes its outputs to new folders with Spark's own writer, then commits one small journal entry that lists
every table's folders and the steps finished so far. A step's outputs therefore become visible atomically, data is
never overwritten while it is being read, and an interrupted run resumes by skipping the finished steps.

    <root>/journal/0000000007.json
    <root>/<table>/rows-<id>/part-*.parquet
    <root>/<table>/rows-in-2000-buckets-<id>/part-*.parquet
    <root>/<table>/rows-<id>/day=2024-01-30/part-*.parquet
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from portledger.operators.cleaning import delete_where
from portledger.operators.keys import match_column_names, with_match_columns
from portledger.operators.packing import PackedColumns
from portledger.session import shuffle_partitions
from portledger.sources.buckets import read_bucketed, write_bucketed
from portledger.sources.files import Folder, OutputFolder, zstd_writer
from portledger.sources.journal import Journal, JournalEntry
from portledger.sources.parquet import (
    empty_table,
    coalesce_small_files,
    read_with_schema,
)
from portledger.sources.scratch import scratch_scope
from portledger.tables import Table

_BUCKETED_FOLDER = re.compile(r"/rows-in-(\d+)-buckets-\w+$")
_DAY_FOLDER = re.compile(r"/day=(\d{4}-\d\d-\d\d)$")


class ConflictError(RuntimeError):
    """Another writer finished the same step, or changed a table that this step replaces. Nothing was committed."""


def _is_external(folder: str) -> bool:
    return ":/" in folder


def _referenced_write_folders(tables: Mapping[str, list[str]]) -> set[str]:
    """Return the output folders, one per write, that the tables reference in whole or in part."""
    return {
        "/".join(folder.split("/")[:2])
        for folders in tables.values()
        for folder in folders
    }


def day_of(folder: str) -> date | None:
    """Return the date of a ``day=`` partition folder, or ``None`` for any other folder."""
    match = _DAY_FOLDER.search(folder)
    return date.fromisoformat(match[1]) if match else None


class Warehouse:
    """The tables under one root folder. All state is persisted, so a new instance resumes where another stopped.

    A merged table keeps its initial bucket count, which defaults to the number of shuffle partitions. Passing
    ``buckets`` rebuckets the table on its next merge.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets
        self.root = str(root).rstrip("/")
        self.journal = Journal(Folder(spark, f"{self.root}/journal"))
        self._written: dict[str, OutputFolder] = {}
        self._committed: set[str] = set()

    def finished_steps(self) -> set[str]:
        return set(self.journal.latest().finished)

    def holds(self, table: Table) -> bool:
        """Return whether any step has committed the table, even if it is empty."""
        return table.name in self.journal.latest().tables

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table. A table that was never written is empty."""
        return self.read_folders(
            table, self.journal.latest().tables.get(table.name, [])
        )

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        return read_with_schema(self.spark, table, *map(self.path_of, folders))

    def path_of(self, folder: str) -> str:
        return folder if _is_external(folder) else f"{self.root}/{folder}"

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Initialize tables from external Parquet files, which are never copied or modified."""
        with self.step() as step:
            for table, path in paths.items():
                step.set_folders(table, [Folder(self.spark, path).uri])

    def full_refresh(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and return the stored result."""
        with self.step() as step:
            return step.replace(table, df)

    @contextmanager
    def step(self, *names: str) -> Iterator[Step]:
        """Open a transaction that commits on exit and marks ``names`` as finished. Nothing is committed on error."""
        step = Step(self, names)
        with scratch_scope():
            yield step
        if step.names or step.changes:
            self.commit(step)

    def write(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Column | None = None,
        partition_name: str = "day",
    ) -> list[str]:
        """Write ``df`` to new folders, one per ``partition_by`` value if given. They are invisible until committed."""
        folder = self.new_folder(table, "rows")
        df = df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.types.items()
            ]
        )
        if partition_by is None:
            zstd_writer(df).parquet(self.path_of(folder))
            return [folder]
        zstd_writer(df.withColumn(partition_name, partition_by)).partitionBy(
            partition_name
        ).parquet(self.path_of(folder))
        return self._subfolders(folder, f"{partition_name}=")

    def commit(self, step: Step) -> None:
        """Commit the step's changes, then delete the day partitions it dropped if this run wrote them."""
        self.journal.add(step.apply_to)
        self._committed |= (
            _referenced_write_folders(step.changes) & self._written.keys()
        )
        for folder in step.dropped_days:
            parent, _, partition = folder.rpartition("/")
            if parent in self._written:
                self._written[parent].discard(partition)

    def discard_own_retired(self) -> None:
        """Delete folders this run committed that are no longer referenced. Long-running jobs call this periodically."""
        for folder in set(self._committed) - _referenced_write_folders(
            self.journal.latest().tables
        ):
            self._written[folder].discard()
            self._committed.discard(folder)

    def retired_folders(self) -> list[str]:
        """List unreferenced folders: replaced versions, purged partitions from earlier runs, and uncommitted output.

        A run never deletes another run's output. Pass this list to an external cleanup while no job is running.
        """
        referenced = {
            folder
            for folders in self.journal.latest().tables.values()
            for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table_name in Folder(self.spark, self.root).names():
            for folder in self._subfolders(table_name, "rows-"):
                candidates += (
                    self._subfolders(folder, "day=")
                    if folder in referenced_parents
                    else [folder]
                )
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in referenced
        ]

    def new_folder(self, table: Table, prefix: str) -> str:
        """Allocate a unique output folder for the table and record it as owned by this run."""
        target = OutputFolder(self.spark, self.path_of(table.name), prefix)
        folder = f"{table.name}/{target.name}"
        self._written[folder] = target
        return folder

    def _subfolders(self, parent: str, prefix: str) -> list[str]:
        names = Folder(self.spark, f"{self.root}/{parent}").names()
        return [f"{parent}/{name}" for name in names if name.startswith(prefix)]


class Step:
    """An atomic set of changes to multiple tables. Different tables may be written from separate threads."""

    def __init__(self, warehouse: Warehouse, names: tuple[str, ...]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.names = names
        self.dropped_days: list[str] = []
        snapshot = warehouse.journal.latest()
        self._before = snapshot.tables
        self.finished_before = snapshot.finished
        self.changes: dict[str, list[str]] = {}
        self._replaced: set[str] = set()

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the start of the transaction."""
        return self.warehouse.read_folders(table, self._before.get(table.name, []))

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Like ``read``, but prune a day-partitioned table to ``days`` without listing its other partitions."""
        folders = [
            folder
            for folder in self._before.get(table.name, [])
            if day_of(folder) in days
        ]
        return self.warehouse.read_folders(table, folders)

    def days(self, table: Table) -> set[date]:
        """Return the partition dates of a day-partitioned table as of the start of the transaction."""
        return set(map(day_of, self._before.get(table.name, []))) - {None}

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders, including this transaction's pending changes."""
        return self.changes.get(table.name, self._before.get(table.name, []))

    def swap_folders(
        self, table: Table, old_folders: Collection[str], new_folders: list[str]
    ) -> None:
        self.changes[table.name] = [
            folder for folder in self.folders(table) if folder not in old_folders
        ] + new_folders

    def set_folders(self, table: Table, folders: list[str]) -> None:
        self.changes[table.name] = folders
        self._replaced.add(table.name)

    def add_folders(self, table: Table, folders: list[str]) -> None:
        self.changes[table.name] = self.folders(table) + folders

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self.set_folders(table, self.warehouse.write(table, df))
        return self.warehouse.read_folders(table, self.folders(table))

    def replace_parts(
        self,
        table: Table,
        partition_by: Column,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite only ``partitions`` of a table partitioned by ``partition_by`` with ``transform(their rows)``."""
        old_folders = [
            folder
            for folder in self.folders(table)
            if int(folder.rpartition("/part=")[2]) in partitions
        ]
        df = transform(self.warehouse.read_folders(table, old_folders)).withColumn(
            "part", partition_by
        )
        packed_cols = PackedColumns.of("_texts", df)
        df = packed_cols.unpack(packed_cols.pack(df).hint("rebalance", "part"))
        self.swap_folders(
            table, old_folders, self.warehouse.write(table, df, partition_by, "part")
        )
        self._replaced.add(table.name)

    def merge(
        self, table: Table, key: str, merge_fn: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``merge_fn(existing_df, num_buckets)`` and return the stored result.

        ``merge_fn`` joins on the string column ``key``. Its input includes the key's match columns, and its output must
        stay partitioned by them. Any columns it adds are stored, but a plain read does not return them.
        The table is bucketed so that the next merge shuffles only the incoming batch.
        """
        warehouse = self.warehouse
        folders = self.folders(table)
        bucket_cols = match_column_names([key])
        bucket_match = len(folders) == 1 and _BUCKETED_FOLDER.search(folders[0])
        num_buckets = warehouse.buckets or (
            int(bucket_match[1]) if bucket_match else shuffle_partitions(self.spark)
        )
        if bucket_match and int(bucket_match[1]) == num_buckets:
            uri = Folder(self.spark, warehouse.path_of(folders[0])).uri
            existing_df = read_bucketed(
                self.spark,
                uri,
                "{}, {} bigint, {} string".format(table.schema, *bucket_cols),
                bucket_cols,
                num_buckets,
            )
        else:
            existing_df = with_match_columns(
                warehouse.read_folders(table, folders), [key]
            )
        merged_df = merge_fn(existing_df, num_buckets)
        target = warehouse.new_folder(table, f"rows-in-{num_buckets}-buckets")
        write_bucketed(
            with_match_columns(merged_df, [key]),
            Folder(self.spark, warehouse.path_of(target)).uri,
            bucket_cols,
            num_buckets,
        )
        self.set_folders(table, [target])
        return warehouse.read_folders(
            Table(table.name, dict(merged_df.dtypes)), [target]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self.add_folders(table, self.warehouse.write(table, df))

    def append_table(self, table: Table, source: Table) -> None:
        """Append the current contents of ``source``. Folders are immutable, so they are shared rather than copied."""
        self.add_folders(table, self.folders(source))

    def append_by_day(
        self,
        table: Table,
        df: DataFrame,
        day_col: Column,
        replacing: Collection[date] = (),
    ) -> None:
        """Append ``df`` partitioned by day, dropping the existing data for the days in ``replacing``.

        Rows are not shuffled: each task writes one file per day in its data.
        External files are not partitioned this way, so the first append rewrites their rows along with the new ones.
        """
        self.drop_days(table, lambda day: day in replacing)
        external_folders = [
            folder for folder in self.folders(table) if _is_external(folder)
        ]
        if external_folders:
            external_df = delete_where(
                self.warehouse.read_folders(table, external_folders),
                day_col.isin(*replacing),
            )
            df = df.selectExpr(*table.columns).unionByName(external_df)
        managed_folders = [
            folder for folder in self.folders(table) if not _is_external(folder)
        ]
        self.changes[table.name] = managed_folders + self.warehouse.write(
            table, coalesce_small_files(df), day_col
        )

    def drop_days(self, table: Table, should_drop: Callable[[date], bool]) -> None:
        """Drop the matching day partitions without reading any data. Rows without a day are always retained."""
        retained_folders = []
        for folder in self.folders(table):
            if (day := day_of(folder)) and should_drop(day):
                self.dropped_days.append(folder)
            else:
                retained_folders.append(folder)
        self.changes[table.name] = retained_folders

    def apply_to(self, entry: JournalEntry) -> None:
        """Apply this transaction's changes to the latest journal entry, preserving concurrent appends."""
        if already_finished := set(self.names) & set(entry.finished):
            raise ConflictError(f"Already finished: {sorted(already_finished)}")
        for name, after in self.changes.items():
            before, current = self._before.get(name, []), entry.tables.get(name, [])
            if name in self._replaced and current != before:
                raise ConflictError(f"{name} changed while this step was running")
            removed, added = set(before) - set(after), set(after) - set(before)
            entry.tables[name] = [
                folder for folder in current if folder not in removed
            ] + sorted(added)
        entry.finished.extend(self.names)
