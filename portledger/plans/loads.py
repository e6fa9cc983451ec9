"""Load feeds: clean and audit the raw rows, upsert them into their master table, and archive them unchanged.

Every raw row is tagged with the ``run_date`` it is loaded under. Loading multiple dates at once gives the same result
as one run per date, but reads and rewrites each master only once. The daily cycle, the backfill and the streams
therefore share this implementation.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from portledger.functions.dates import date_array, retention_cutoff
from portledger.operators.cleaning import union_by_name
from portledger.operators.dedup import one_per_key
from portledger.operators.joins import drop_ambiguous_keys, join_dimension
from portledger.operators.keys import aggregate_by
from portledger.operators.merge import upsert
from portledger.operators.orphans import count_orphan_keys
from portledger.operators.rules import (
    build_audit_log_entries,
    count_violations,
    filter_valid_rows,
)
from portledger.plans.feeds import (
    CIRCUITS,
    CORES,
    DEVICES,
    Feed,
    accepted_device_audits,
)
from portledger.plans.ledger import FULL_LOAD_CONSUMER
from portledger.session import run_concurrently
from portledger.sources.scratch import save
from portledger.sources.warehouse import Step
from portledger.tables import ERROR_LOG, Table

MasterReader = Callable[[Table], DataFrame]

# Maximum number of run dates for which a key's versions are pivoted into a single row.
_DATES_PER_ROW = 32


def _with_min_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", lit(date.min.isoformat()).cast("date"))


def is_effective_on(valid_from: Column, valid_to: Column, run_date: Column) -> Column:
    """Return whether a version of a master row is current after the run on ``run_date``."""
    return (valid_from <= run_date) & (valid_to.isNull() | (run_date < valid_to))


def known_devices(master_df: DataFrame, *accepted_dfs: DataFrame) -> DataFrame:
    """Return each lowercased device name with ``known_since``, the first run date on which it is in the master."""
    names_df = union_by_name(
        df.select("epe_name", "run_date")
        for df in (_with_min_run_date(master_df), *accepted_dfs)
    ).dropna()
    return names_df.groupBy(lower("epe_name").alias("epe_name")).agg(
        F.min("run_date").alias("known_since")
    )


def _filter_cores_on_known_devices(
    cores_df: DataFrame, known_devices_df: DataFrame
) -> DataFrame:
    """Keep the cores whose device is known as of their run date.

    Distinct device names are checked first, and the full rows are joined only to the names that fail on some date.
    That list is materialized so Spark knows its size: while it is small enough to broadcast, the cores are neither
    shuffled nor sorted by device.
    """
    cores_df = cores_df.filter("ne_id IS NOT NULL")
    names_df = aggregate_by(cores_df, ["ne_id"], F.min("run_date").alias("first_sent"))
    unmatched_df = join_dimension(
        names_df, known_devices_df, {"ne_id": "epe_name"}
    ).filter("known_since IS NULL OR known_since > first_sent")
    joined_df = join_dimension(
        cores_df, save(unmatched_df.hint("rebalance")), ["ne_id"]
    )
    return joined_df.filter("first_sent IS NULL OR known_since <= run_date").drop(
        "first_sent", "known_since"
    )


class Loads:
    """The results of loading feeds into the master tables, as DataFrames. An omitted feed is treated as empty.

    Within a run date, circuits load before devices and devices before cores.
    """

    def __init__(
        self,
        read_master: MasterReader,
        raw: Mapping[Feed, DataFrame],
        run_dates: Sequence[date],
    ):
        self.masters = read_master
        self.raw = dict(raw)
        self.run_dates = sorted(run_dates)
        self._accepted: dict[Feed, DataFrame] = {}
        self._locks = {feed: Lock() for feed in raw}

    @classmethod
    def on_date(
        cls, read_master: MasterReader, raw: Mapping[Feed, DataFrame], run_date: date
    ) -> Loads:
        """Load each feed as a single batch on ``run_date``, regardless of its delivery dates."""
        dated_feeds = {
            feed: df.withColumn("run_date", lit(run_date)) for feed, df in raw.items()
        }
        return cls(read_master, dated_feeds, [run_date])

    @classmethod
    def by_delivery(
        cls,
        read_master: MasterReader,
        raw: Mapping[Feed, DataFrame],
        run_dates: Sequence[date],
    ) -> Loads:
        """Load one batch per delivery date. ``run_dates`` must include every delivery date."""
        dated_feeds = {
            feed: df.withColumn("run_date", col("delivery_date"))
            for feed, df in raw.items()
        }
        return cls(read_master, dated_feeds, run_dates)

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the cleaned, valid rows with the master's key column. Keys are not yet deduplicated."""
        with self._locks[feed]:
            if feed not in self._accepted:
                self._accepted[feed] = self._accept(feed)
            return self._accepted[feed]

    def _accept(self, feed: Feed) -> DataFrame:
        valid_df = filter_valid_rows(self.raw[feed], feed.rules())
        if feed is DEVICES:
            # Materialize these rows: they require a shuffle, and the merge, three audits and the core load reuse them.
            return save(drop_ambiguous_keys(valid_df, ["run_date", "epe_name"]))
        if feed is CORES:
            device_dfs = [self.accepted(DEVICES)] if DEVICES in self.raw else []
            valid_df = _filter_cores_on_known_devices(
                valid_df, known_devices(self.masters(DEVICES.master), *device_dfs)
            )
        return feed.with_key(valid_df)

    def master(
        self,
        feed: Feed,
        existing_df: DataFrame | None = None,
        buckets: int | None = None,
        watch: Sequence[str] = (),
    ) -> DataFrame:
        """Return the master after the last run date, keeping the first row to arrive on each key's latest run date.

        Rows are never deleted. ``existing_df`` optionally supplies the previous master, bucketed into ``buckets``.
        See ``upsert`` for ``watch``.
        """
        return upsert(
            self.masters(feed.master) if existing_df is None else existing_df,
            self.accepted(feed),
            feed.key,
            prefer=[desc("run_date"), "arrival_seq"],
            keep_key_spelling=feed.keeps_key_spelling,
            spell_like=(
                ["run_date", "arrival_seq"]
                if feed.keeps_key_spelling and len(self.run_dates) > 1
                else ()
            ),
            watch=watch,
            buckets=buckets,
        )

    def versions(self, feed: Feed) -> DataFrame:
        """Return every version of the master rows with a non-null key.

        A version is valid from ``run_date`` until ``replaced_on``, which is null for the current version.
        """
        key = feed.key
        versions_df = _with_min_run_date(self.masters(feed.master)).filter(
            isnotnull(key)
        )
        if feed not in self.raw:
            return versions_df.withColumn("replaced_on", lit(None).cast("date"))
        daily_df = one_per_key(
            self.accepted(feed).filter(isnotnull(key)),
            [key, "run_date"],
            ["arrival_seq"],
        )
        # Each key now has at most one row per run date, so the number of dates bounds the window partition size.
        key_window = Window.partitionBy(xxhash64(lower(key)), lower(key)).orderBy(
            "run_date"
        )
        versions_df = union_by_name(
            [versions_df, daily_df.select(*versions_df.columns, "arrival_seq")]
        )
        return versions_df.withColumn("replaced_on", lead("run_date").over(key_window))

    def versions_of(self, feed: Feed, *columns: Column | str) -> DataFrame:
        """Return the version history of the given columns, equivalent to ``versions`` on every date.

        With at most ``_DATES_PER_ROW`` run dates, this takes one shuffle instead of two, and consecutive versions
        with identical values are collapsed into one.
        """
        if feed not in self.raw or len(self.run_dates) > _DATES_PER_ROW:
            return self.versions(feed).select("run_date", *columns, "replaced_on")
        df = union_by_name(
            [_with_min_run_date(self.masters(feed.master)), self.accepted(feed)]
        ).filter(isnotnull(feed.key))
        version = struct("arrival_seq", "run_date", struct(*columns).alias("held"))
        df = df.select(feed.key, version.alias("version"))
        version_dates = dict.fromkeys([date.min, *self.run_dates])
        first_version_per_date = [
            expr(f"min(version) FILTER (WHERE version.run_date = DATE '{day}')")
            for day in version_dates
        ]
        per_key_df = aggregate_by(
            df,
            [feed.key],
            array_compact(array(*first_version_per_date)).alias("versions"),
        )
        per_key_df = per_key_df.selectExpr(
            "filter(versions, (one, n) -> NOT (one.held <=> get(versions, n - 1).held)) AS changes"
        )
        changes_df = per_key_df.selectExpr(
            "changes.run_date AS dates", "posexplode(changes) AS (place, version)"
        )
        return changes_df.selectExpr(
            "version.run_date", "version.held.*", "get(dates, place + 1) AS replaced_on"
        )

    def on_each_date(self, versions_df: DataFrame) -> DataFrame:
        """Explode each version into one row per ``run_date`` on which it is effective."""
        day = col("_day")
        exploded_df = versions_df.withColumn(
            "_day", explode(date_array(self.run_dates))
        )
        exploded_df = exploded_df.filter(
            is_effective_on(col("run_date"), col("replaced_on"), day)
        )
        return exploded_df.withColumn("run_date", day).drop("_day", "replaced_on")

    def errors(self, feed: Feed) -> DataFrame:
        """Return the feed's error log entries per run date."""
        group_columns = ["run_date"]
        if feed is DEVICES:
            counts_df = count_violations(
                self.accepted(feed), accepted_device_audits(), group_columns
            )
            counts_df = union_by_name([counts_df, self._unsent_devices()])
        else:
            counts_df = count_violations(self.raw[feed], feed.rules(), group_columns)
        return build_audit_log_entries(counts_df, feed.name, group_columns)

    def _unsent_devices(self) -> DataFrame:
        """Count the devices referenced by circuits but missing from each run date's accepted device rows."""
        referenced_devices_df = self.versions_of(CIRCUITS, "epe_name").distinct()
        counts_df = count_orphan_keys(
            self.on_each_date(referenced_devices_df),
            self.accepted(DEVICES),
            "epe_name",
            "epe_name",
            by=["run_date"],
        )
        return counts_df.select(
            "run_date",
            lit("No matching epe_name").alias("remarks"),
            col("certain_keys").alias("occurrences"),
        )


def append_error_log(
    step: Step, entries_df: DataFrame, replacing: Collection[date] = ()
) -> None:
    """Append entries to the error log, overwriting only the partitions for the run dates in ``replacing``."""
    step.append_by_day(
        ERROR_LOG, entries_df.hint("rebalance", "run_date"), col("run_date"), replacing
    )


def archive_feed(step: Step, feed: Feed, raw: DataFrame, as_of: date) -> None:
    """Append raw rows to the feed's archive, then purge rows past the retention period on ``as_of``.

    The archive is partitioned by the date of ``updated``, so a purge drops partitions without rewriting data. Rows
    already expired on arrival all go to the last expired date, so a stale export cannot create thousands of partitions.
    """
    last_expired_date = as_of - timedelta(days=feed.retention_days + 1)
    is_expired = col("updated") < retention_cutoff(lit(as_of), feed.retention_days)
    step.append_by_day(
        feed.archive,
        raw,
        when(is_expired, last_expired_date).otherwise(col("updated").cast("date")),
    )
    step.drop_days(feed.archive, lambda day: day <= last_expired_date)


def store_masters(step: Step, loads: Loads, feeds: Sequence[Feed] = ()) -> None:
    """Upsert each feed into its master table, restricted to ``feeds`` if given."""
    merge_tasks = [
        partial(step.merge, feed.master, feed.key, partial(loads.master, feed))
        for feed in feeds or loads.raw
    ]
    run_concurrently(step.spark, *merge_tasks)


def store_errors(step: Step, loads: Loads, replacing: Collection[date] = ()) -> None:
    """Append the audit results of all feeds to the error log in a single write."""
    append_error_log(
        step, union_by_name(loads.errors(feed) for feed in loads.raw), replacing
    )


def store_archives(step: Step, loads: Loads) -> None:
    """Archive each feed and apply its retention period as of the last run date."""
    archive_tasks = [
        partial(archive_feed, step, feed, raw_df, loads.run_dates[-1])
        for feed, raw_df in loads.raw.items()
    ]
    run_concurrently(step.spark, *archive_tasks)


OutputWriter = Callable[[Step, Loads], None]
ALL_OUTPUT_WRITERS = (store_masters, store_errors, store_archives)


def get_consumer_name(outputs: Sequence[OutputWriter]) -> str:
    """Return the ledger consumer name for a load that writes these outputs."""
    return (
        FULL_LOAD_CONSUMER
        if set(outputs) == set(ALL_OUTPUT_WRITERS)
        else "-".join(sorted(writer.__name__ for writer in outputs))
    )


def store_loads(
    step: Step, loads: Loads, outputs: Sequence[OutputWriter] = ALL_OUTPUT_WRITERS
) -> None:
    """Write the load outputs concurrently. They become visible atomically when the transaction commits."""
    run_concurrently(step.spark, *[partial(writer, step, loads) for writer in outputs])
