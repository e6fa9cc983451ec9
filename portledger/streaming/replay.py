"""Replay stored feed tables through a streaming job by simulating the arrival of their deliveries."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from portledger.plans.feeds import Feed
from portledger.session import run_concurrently
from portledger.sources.files import Folder, OutputFolder, zstd_writer
from portledger.sources.parquet import (
    scan_feed,
    list_delivery_folders,
    write_deliveries,
)
from portledger.sources.scratch import create_scratch_folder
from portledger.sources.warehouse import Warehouse
from portledger.streaming.deliveries import StreamJob


class StagedDeliveries:
    """Context manager that stages feed tables as deliveries in the shared scratch folder and deletes them on exit."""

    def __init__(self, spark: SparkSession, raw_dfs: Mapping[Feed, DataFrame]):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "replay")
        self.inbox = f"{self._folder.path}/inbox"
        staging_paths = {
            feed: f"{self._folder.path}/waiting/{feed.name}" for feed in raw_dfs
        }
        run_concurrently(
            spark,
            *[
                partial(write_deliveries, raw_dfs[feed], path)
                for feed, path in staging_paths.items()
            ],
        )
        self._waiting = {
            feed: list_delivery_folders(spark, path)
            for feed, path in staging_paths.items()
        }
        self.dates = sorted(
            {day for folders in self._waiting.values() for day in folders}
        )

    def deliver(self, dates: Collection[date]) -> None:
        """Move the deliveries for ``dates`` into the inbox, one whole folder at a time."""
        for feed, folders in self._waiting.items():
            for day in sorted(folders.keys() & dates):
                relative_path = f"{feed.name}/{folders.pop(day)}"
                self._folder.move(f"waiting/{relative_path}", f"inbox/{relative_path}")

    def send_again(self) -> None:
        """Write a duplicate of each feed's first delivery to the inbox to simulate a retry by the source."""

        def duplicate_first_delivery(feed: Feed) -> None:
            path = f"{self.inbox}/{feed.name}"
            for first_delivery in Folder(self._spark, path).names()[:1]:
                output_folder = OutputFolder(self._spark, path, "sent-again")
                zstd_writer(
                    scan_feed(self._spark, f"{path}/{first_delivery}", feed.table)
                ).parquet(output_folder.path)

        run_concurrently(
            self._spark,
            *[partial(duplicate_first_delivery, feed) for feed in self._waiting],
        )

    def __enter__(self) -> StagedDeliveries:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    raw_dfs: Mapping[Feed, DataFrame],
    sittings: int = 2,
) -> None:
    """Replay the feeds in date order over up to ``sittings`` job runs. Only persisted state survives between runs.

    The last run also receives a duplicate of each feed's first delivery.
    """
    with StagedDeliveries(warehouse.spark, raw_dfs) as staged:
        dates_per_run = max(ceil(len(staged.dates) / sittings), 1)
        for start in range(0, len(staged.dates), dates_per_run):
            staged.deliver(staged.dates[start : start + dates_per_run])
            if start + dates_per_run >= len(staged.dates):
                staged.send_again()
            job.drain(warehouse, staged.inbox)
