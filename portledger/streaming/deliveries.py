"""Exactly-once processing of feed deliveries from an inbox folder.

Sources put each upload in its own folder under ``<inbox>/<feed name>/``, in date order, for example by moving a
completed folder there. A micro-batch may contain any number of deliveries. Jobs produce the same result as if these
had arrived one at a time, so catching up on a week's backlog rewrites their tables once rather than seven times.

Spark's checkpoint tracks the files read, and the ingestion ledger tracks the rows consumed. When Spark replays a batch
after a crash, or a source resends all or part of a delivery, only the new rows are processed.

Jobs keep their state between batches in tables committed in the same transaction. Spark's stateful operators would
send all rows for a key to one task, and a single skewed line, port or duplicated row may make up much of a delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc
from pyspark.sql.streaming import StreamingQuery

from portledger.operators.cleaning import union_by_name
from portledger.operators.dedup import one_per_key
from portledger.plans.feeds import Feed
from portledger.plans.ledger import IngestionLedger
from portledger.session import run_concurrently
from portledger.sources.parquet import stream_feed
from portledger.sources.scratch import save, scratch_scope
from portledger.sources.warehouse import Step, Warehouse
from portledger.tables import ARRIVAL_COLUMNS

_PARENT_FOLDER_EXPR = "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name))"


@dataclass(frozen=True)
class DeliveryBatch:
    """The new deliveries in a micro-batch: the rows and sorted delivery dates of each feed. Either may be empty."""

    rows: Mapping[Feed, DataFrame]
    dates: Mapping[Feed, list[date]]

    @property
    def feeds_with_rows(self) -> list[Feed]:
        return [feed for feed, days in self.dates.items() if days]

    @property
    def all_dates(self) -> list[date]:
        return sorted({day for days in self.dates.values() for day in days})

    def without(self, excluded_dates: Mapping[Feed, Collection[date]]) -> DeliveryBatch:
        dates = {
            feed: [day for day in days if day not in excluded_dates[feed]]
            for feed, days in self.dates.items()
        }
        rows = {
            feed: self.rows[feed].filter(col("delivery_date").isin(days))
            for feed, days in dates.items()
        }
        return DeliveryBatch(rows, dates)


def _drop_redelivered_rows(feed: Feed, df: DataFrame) -> DataFrame:
    """Deduplicate rows across uploads (``sending``). For feeds that repeat rows, keep the duplicates within one upload."""
    if not feed.repeats_rows:
        return one_per_key(df, list(ARRIVAL_COLUMNS), ["sending"])
    upload_counts_df = df.groupBy(*ARRIVAL_COLUMNS, "sending").count()
    top_upload_df = one_per_key(
        upload_counts_df, list(ARRIVAL_COLUMNS), [desc("count"), "sending"]
    )
    return df.join(top_upload_df, [*ARRIVAL_COLUMNS, "sending"], "left_semi")


def _get_unconsumed_rows(
    feed: Feed, ledger: IngestionLedger, df: DataFrame, dates: Sequence[date]
) -> tuple[DataFrame, list[date]]:
    """Return the unconsumed rows, deduplicated across uploads, and their delivery dates.

    The arrival keys alone identify which dates have new rows and which were redelivered. Full rows are shuffled only
    for dates that were redelivered or are partially consumed.
    """
    is_redelivered = (
        F.min("sending") != F.max("sending") if feed.repeats_rows else count("*") > 1
    )
    arrivals_df = (
        ledger.unconsumed(df.select(*ARRIVAL_COLUMNS, "sending"), dates)
        .groupBy(*ARRIVAL_COLUMNS)
        .agg(is_redelivered.alias("again"))
    )
    redelivered_by_date = dict(
        arrivals_df.groupBy("delivery_date").agg(bool_or("again")).collect()
    )

    def filter_unconsumed(days: Sequence[date]) -> DataFrame:
        return ledger.unconsumed(df.filter(col("delivery_date").isin(days)), days)

    new_dfs = [
        filter_unconsumed(
            [day for day, redelivered in redelivered_by_date.items() if not redelivered]
        )
    ]
    if redelivered_dates := [
        day for day, redelivered in redelivered_by_date.items() if redelivered
    ]:
        new_dfs.append(
            _drop_redelivered_rows(feed, filter_unconsumed(redelivered_dates))
        )
    return union_by_name(new_dfs), sorted(redelivered_by_date)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its input columns per feed (``reads``) and its batch handler (``stores``).

    ``name`` identifies its checkpoint within a warehouse. Jobs with the same ``consumer`` share a ledger, so one can
    take over from another. Deliveries after the cutoff date returned by ``stores_apart_after`` are committed in a
    separate transaction.
    """

    name: str
    reads: Mapping[Feed, Sequence[str]]
    stores: Callable[[Step, DeliveryBatch], None]
    consumer: str | None = None
    stores_apart_after: Callable[[Step], date | None] | None = None

    def start(
        self, warehouse: Warehouse, inbox: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if none is given."""
        stream_df = union_by_name(
            stream_feed(warehouse.spark, f"{inbox}/{feed.name}", feed.table).selectExpr(
                f"'{feed.name}' AS feed",
                f"xxhash64({_PARENT_FOLDER_EXPR}) AS sending",
                *self._columns(feed),
            )
            for feed in self.reads
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: self._consume(warehouse, batch_df)
            )
            .option("checkpointLocation", f"{warehouse.root}/checkpoints/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def drain(self, warehouse: Warehouse, inbox: str) -> None:
        """Process all deliveries that arrived since the last run, blocking until done."""
        self.start(warehouse, inbox).awaitTermination()

    def _columns(self, feed: Feed) -> list[str]:
        return list(dict.fromkeys([*ARRIVAL_COLUMNS, *self.reads[feed]]))

    def _ledger(self, step: Step, feed: Feed) -> IngestionLedger:
        return IngestionLedger(step, feed, self.consumer or self.name)

    def _new_deliveries(self, snapshot: Step, batch_df: DataFrame) -> DeliveryBatch:
        feed_dates = batch_df.select("feed", "delivery_date").distinct().collect()

        def extract_new_rows(feed: Feed) -> tuple[DataFrame, list[date]]:
            feed_df = batch_df.filter(col("feed") == feed.name).select(
                "sending", *self._columns(feed)
            )
            if not (
                dates := sorted(day for name, day in feed_dates if name == feed.name)
            ):
                return feed_df.drop("sending").limit(0), []
            new_df, dates = _get_unconsumed_rows(
                feed, self._ledger(snapshot, feed), feed_df, dates
            )
            return save(new_df.select(*self._columns(feed)), compact=True), dates

        dfs, dates = zip(
            *run_concurrently(
                snapshot.spark,
                *[partial(extract_new_rows, feed) for feed in self.reads],
            )
        )
        return DeliveryBatch(dict(zip(self.reads, dfs)), dict(zip(self.reads, dates)))

    def _consume(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        # Delete the versions replaced by the previous batch. Readers had the gap between batches to finish with them.
        warehouse.discard_own_retired()
        snapshot = Step(warehouse, ())
        with scratch_scope():
            try:
                deliveries = self._new_deliveries(snapshot, batch_df.persist())
            finally:
                batch_df.unpersist()
            cutoff_date = (
                self.stores_apart_after and self.stores_apart_after(snapshot)
            ) or date.max
            dates_after_cutoff = {
                day for day in deliveries.all_dates if day > cutoff_date
            }
            for excluded_dates in (
                dates_after_cutoff,
                set(deliveries.all_dates) - dates_after_cutoff,
            ):
                if (
                    sub_batch := deliveries.without(
                        dict.fromkeys(self.reads, excluded_dates)
                    )
                ).all_dates:
                    self._store(warehouse, sub_batch)

    def _store(self, warehouse: Warehouse, deliveries: DeliveryBatch) -> None:
        with warehouse.step() as step:
            ledgers = {
                feed: self._ledger(step, feed) for feed in deliveries.feeds_with_rows
            }
            ledger_updates = [
                partial(ledger.record, deliveries.rows[feed], deliveries.dates[feed])
                for feed, ledger in ledgers.items()
            ]
            run_concurrently(
                step.spark, partial(self.stores, step, deliveries), *ledger_updates
            )
