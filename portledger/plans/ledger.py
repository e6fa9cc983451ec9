"""Track consumed feed rows so that each is processed exactly once, even when it is redelivered.

A row is identified by its delivery date and arrival sequence number. The ledger is partitioned by delivery date, so a
lookup reads only two narrow columns from the relevant partitions. It is written in the same transaction as the outputs.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from portledger.plans.feeds import Feed
from portledger.sources.warehouse import Step
from portledger.tables import ARRIVAL_COLUMNS, Table

# The daily cycle, the backfill and the streams that write the master, error log and archive all use this consumer
# name, so they share their progress.
FULL_LOAD_CONSUMER = "load"


class IngestionLedger:
    """Tracks which rows of a feed a given consumer has processed."""

    def __init__(self, step: Step, feed: Feed, consumer: str = FULL_LOAD_CONSUMER):
        self._step = step
        self._table = Table(f"{feed.name}_consumed_by_{consumer}", ARRIVAL_COLUMNS)
        self.dates = step.days(self._table)

    def consumed(self, dates: Collection[date]) -> DataFrame:
        return self._step.read_days(self._table, dates)

    def unconsumed(self, df: DataFrame, dates: Collection[date]) -> DataFrame:
        """Return the rows not yet consumed. ``dates`` must include every delivery date in ``df``."""
        return (
            df.join(self.consumed(dates), list(ARRIVAL_COLUMNS), "left_anti")
            if self.dates & set(dates)
            else df
        )

    def record(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Mark rows as consumed. Existing partitions in ``dates`` are rewritten to avoid adding a folder per batch."""
        existing_dates = self.dates & set(dates)
        arrivals_df = df.select(*ARRIVAL_COLUMNS)
        if existing_dates:
            arrivals_df = arrivals_df.unionByName(self.consumed(existing_dates))
        self._step.append_by_day(
            self._table, arrivals_df, col("delivery_date"), replacing=existing_dates
        )
