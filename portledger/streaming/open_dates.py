"""Streaming load state that gives the same result as one batch cycle per date, regardless of micro-batch boundaries.

A date cannot be finalized incrementally: a later file may duplicate a device name, contain an earlier row for a key,
or contain the devices of cores that have already arrived. A job therefore keeps its latest dates *open*. It retains
their raw rows and a snapshot of the master tables from before them, and reprocesses the open dates when more of their
rows arrive.

Open dates close when a later date arrives and every feed has caught up with them, or after ``MAX_OPEN_DAYS``. A new row
for a closed date that its feed has advanced past could overwrite newer data. It is archived, counted in the error log
and quarantined in the feed's late rows table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from portledger.operators.cleaning import union_by_name
from portledger.operators.rules import build_audit_log_entries
from portledger.plans.feeds import CORES, DEVICES, Feed
from portledger.plans.ledger import IngestionLedger
from portledger.plans.loads import Loads, append_error_log, archive_feed
from portledger.session import run_concurrently
from portledger.sources.warehouse import Step
from portledger.streaming.deliveries import DeliveryBatch
from portledger.tables import ERROR_LOG, Table

MAX_OPEN_DAYS = 7
LATE_REMARK = "Set aside: delivered after its date was closed"

# Merges master tables, given the load results, the feeds to merge, and the subset whose open dates are being reprocessed.
MergeMastersFn = Callable[[Step, Loads, Sequence[Feed], Collection[Feed]], None]


def late_rows_table(feed: Feed) -> Table:
    return Table(f"{feed.name}_late", feed.table.types)


class OpenDateState:
    """State for one load job's open dates. Only the raw rows are written; the other tables reference existing folders."""

    def __init__(self, job: str, feeds: Sequence[Feed], merge_masters: MergeMastersFn):
        self._feeds = feeds
        self._store_masters = merge_masters
        self._rows = {
            feed: Table(f"{feed.name}_open_in_{job}", feed.table.types)
            for feed in feeds
        }
        self._log = Table(f"{ERROR_LOG.name}_open_in_{job}", ERROR_LOG.types)
        self._before, self._after = (
            {
                feed.master: Table(
                    f"{feed.master.name}_{phase}_{job}", feed.master.types
                )
                for feed in feeds
            }
            for phase in ("before", "after")
        )

    def last_date(self, step: Step) -> date | None:
        return max(self._dates(step), default=None)

    def load(self, step: Step, deliveries: DeliveryBatch) -> None:
        """Update the master tables affected by the deliveries, the error log for all open dates, and the archives."""
        stays_open = self._stays_open(step, deliveries)
        if not stays_open:
            self._close(step)
        open_dates = {
            feed: step.days(table) if stays_open else set()
            for feed, table in self._rows.items()
        }
        late_dates = {
            feed: self._late_dates(step, feed, open_dates[feed], deliveries.dates[feed])
            for feed in self._feeds
        }
        on_time = deliveries.without(late_dates)
        changed_feeds = {
            *on_time.feeds_with_rows,
            *([CORES] if on_time.dates.get(DEVICES) and open_dates.get(CORES) else []),
        }

        raw_dfs = {
            feed: union_by_name(
                [step.read_days(self._rows[feed], open_dates[feed]), on_time.rows[feed]]
            )
            for feed in self._feeds
        }
        run_dates = sorted(set(on_time.all_dates).union(*open_dates.values()))
        snapshots = self._before if stays_open else {}
        loads = Loads.by_delivery(
            lambda master: step.read(snapshots.get(master, master)), raw_dfs, run_dates
        )
        as_of = max(
            set(deliveries.all_dates).union(
                *(IngestionLedger(step, feed).dates for feed in self._feeds)
            )
        )

        delivery_date = col("delivery_date")
        actions = [
            partial(archive_feed, step, feed, df, as_of)
            for feed, df in deliveries.rows.items()
        ]
        actions += [
            partial(step.append_by_day, self._rows[f], on_time.rows[f], delivery_date)
            for f in on_time.feeds_with_rows
        ]
        if changed_feeds:
            feeds = [feed for feed in self._feeds if feed in changed_feeds]
            for feed in feeds:
                step.set_folders(feed.master, step.folders(self._before[feed.master]))
            actions.append(
                partial(
                    self._store_masters,
                    step,
                    loads,
                    feeds,
                    [feed for feed in feeds if open_dates[feed]],
                )
            )
            actions.append(partial(self._replace_log, step, loads))
        run_concurrently(step.spark, *actions)

        for feed in filter(late_dates.get, self._feeds):
            self._set_aside(
                step,
                feed,
                deliveries.rows[feed].filter(delivery_date.isin(late_dates[feed])),
            )
        for master, snapshot in self._after.items():
            step.set_folders(snapshot, step.folders(master))

    def _dates(self, step: Step) -> set[date]:
        """Return the open dates, or an empty set if another job has changed a master, as reprocessing would undo that."""
        if any(
            step.folders(master) != step.folders(snapshot)
            for master, snapshot in self._after.items()
        ):
            return set()
        return set().union(*map(step.days, self._rows.values()))

    def _stays_open(self, step: Step, deliveries: DeliveryBatch) -> bool:
        if not (open_dates := self._dates(step)):
            return False
        watermark = min(
            max([date.min, *IngestionLedger(step, feed).dates, *deliveries.dates[feed]])
            for feed in self._feeds
        )
        first_date = deliveries.all_dates[0]
        return first_date <= max(open_dates) or (
            watermark < max(open_dates)
            and (first_date - min(open_dates)).days < MAX_OPEN_DAYS
        )

    def _close(self, step: Step) -> None:
        for table in (*self._rows.values(), self._log):
            step.set_folders(table, [])
        for master, snapshot in self._before.items():
            step.set_folders(snapshot, step.folders(master))

    @staticmethod
    def _late_dates(
        step: Step, feed: Feed, open_dates: set[date], incoming_dates: Sequence[date]
    ) -> list[date]:
        ingested_dates = IngestionLedger(step, feed).dates
        closed_dates = ingested_dates - open_dates
        return [
            day
            for day in incoming_dates
            if closed_dates and day <= max(closed_dates) and day < max(ingested_dates)
        ]

    def _replace_log(self, step: Step, loads: Loads) -> None:
        entries = union_by_name(loads.errors(feed) for feed in self._feeds).hint(
            "rebalance", "run_date"
        )
        folders = step.warehouse.write(ERROR_LOG, entries, col("run_date"))
        step.swap_folders(ERROR_LOG, step.folders(self._log), folders)
        step.set_folders(self._log, folders)

    @staticmethod
    def _set_aside(step: Step, feed: Feed, late_df: DataFrame) -> None:
        step.append(late_rows_table(feed), late_df)
        counts = late_df.groupBy(col("delivery_date").alias("run_date")).agg(
            count("*").alias("occurrences")
        )
        append_error_log(
            step,
            build_audit_log_entries(
                counts.withColumn("remarks", lit(LATE_REMARK)), feed.name, ["run_date"]
            ),
        )
