"""Incrementally maintain the master tables and a live report from all four feeds, recomputing only affected rows.

Each merge records in the new master's own files which rows had report-relevant changes, along with their previous
values. This identifies the affected circuits without diffing two versions of any master. The report is
hash-partitioned by circuit, and only partitions that contain an affected circuit are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, lower, pmod, struct, xxhash64

from portledger.operators.cleaning import union_by_name
from portledger.operators.joins import drop_referenced, keep_referenced
from portledger.operators.packing import PackedColumns
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS, Feed
from portledger.plans.loads import Loads
from portledger.plans.report import (
    CABLING_COLUMNS,
    CUSTOMER_COLUMNS,
    DEVICE_COLUMNS,
    DEVICE_JOIN_KEYS,
    PORT_JOIN_KEYS,
    SERVICE_JOIN_KEYS,
    report_rows,
)
from portledger.session import run_concurrently
from portledger.sources.scratch import save
from portledger.sources.warehouse import Step, Warehouse
from portledger.streaming.deliveries import StreamJob
from portledger.streaming.loads import build_load_job
from portledger.tables import LIVE_REPORT, MASTERS, Table

REPORT_PARTS = 32
# Above this fraction of affected circuits, pre-filtering cores and customer profiles shuffles more than it saves.
_SELECTIVE_SHARE = 0.25

# Join keys from circuits to each other master, and the columns of each master that the report depends on.
_LINKS = {
    DEVICES: DEVICE_JOIN_KEYS,
    CORES: PORT_JOIN_KEYS,
    CUSTOMERS: SERVICE_JOIN_KEYS,
}
_WATCHED = {
    CIRCUITS: CIRCUITS.master.columns[1:],
    DEVICES: [*DEVICE_JOIN_KEYS.values(), *DEVICE_COLUMNS],
    CORES: [*PORT_JOIN_KEYS.values(), *CABLING_COLUMNS],
    CUSTOMERS: [*SERVICE_JOIN_KEYS.values(), *CUSTOMER_COLUMNS],
}


def _hash_columns(names: Iterable[str]) -> Column:
    return xxhash64(*map(lower, names))


def _report_partition_id() -> Column:
    return pmod(_hash_columns(["red_id"]), lit(REPORT_PARTS))


def _changed_key_hashes(master: DataFrame, join_keys: Collection[str]) -> DataFrame:
    """Return hashes of the changed rows' current and previous ``join_keys``, since the key itself may have changed."""
    key_versions = [
        struct(*join_keys),
        struct(*[f"previous.{name}" for name in join_keys]),
    ]
    changed_keys = (
        master.filter("previous IS NOT NULL")
        .select(inline(array(*key_versions)))
        .dropna()
    )
    return changed_keys.select(_hash_columns(join_keys).alias("_link")).distinct()


def find_affected_circuits(
    circuits: DataFrame, merged_masters: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return the circuits whose own row, device, port or service was changed by the merges.

    The search shuffles only hashes. A hash collision just recomputes a circuit unnecessarily.
    """
    circuit_hash = _hash_columns(["red_id"]).alias("_circuit")
    affected_dfs = (
        [merged_masters[CIRCUITS].filter("previous IS NOT NULL").select(circuit_hash)]
        if CIRCUITS in merged_masters
        else []
    )
    for feed, join_keys in _LINKS.items():
        if feed in merged_masters:
            key_hashes = circuits.dropna(subset=list(join_keys)).select(
                circuit_hash, _hash_columns(join_keys).alias("_link")
            )
            affected_dfs.append(
                key_hashes.join(
                    _changed_key_hashes(merged_masters[feed], join_keys.values()),
                    "_link",
                    "left_semi",
                ).drop("_link")
            )
    payload = PackedColumns("_texts", CIRCUITS.master.columns)
    packed_df = circuits.select(circuit_hash, payload.packed).join(
        union_by_name(affected_dfs).distinct(), "_circuit", "left_semi"
    )
    return payload.unpack(packed_df).drop("_circuit")


def _prune_lookups(
    circuits: DataFrame, devices: DataFrame, cores: DataFrame, customers: DataFrame
) -> list[DataFrame]:
    """Filter the lookup tables so that only the ports and services referenced by ``circuits`` are aggregated."""
    cores = keep_referenced(
        cores,
        circuits,
        {lookup_col: circuit_col for circuit_col, lookup_col in PORT_JOIN_KEYS.items()},
    )
    customers = keep_referenced(
        customers,
        circuits,
        {
            lookup_col: circuit_col
            for circuit_col, lookup_col in SERVICE_JOIN_KEYS.items()
        },
    )
    return [devices, cores, customers]


def _drop_affected_rows(report: DataFrame, affected_circuits: DataFrame) -> DataFrame:
    payload = PackedColumns.of("_texts", report, but=["red_id"])
    return payload.unpack(
        drop_referenced(payload.pack(report), affected_circuits, ["red_id"])
    )


def _update_masters_and_report(
    geography: DataFrame,
    step: Step,
    loads: Loads,
    feeds: Sequence[Feed],
    redone: Collection[Feed],
) -> None:
    def merge_master(feed: Feed) -> DataFrame:
        return step.merge(
            feed.master, feed.key, partial(loads.master, feed, watch=_WATCHED[feed])
        )

    merged_masters = dict(
        zip(
            feeds,
            run_concurrently(
                step.spark, *[partial(merge_master, feed) for feed in feeds]
            ),
        )
    )
    circuits, *lookups = [
        merged_masters[feed] if feed in merged_masters else step.read(feed.master)
        for feed in FEEDS
    ]
    for feed in redone:
        # Include the changes from the previous merge of the same dates, since reprocessing may have reverted them.
        merged_masters[feed] = union_by_name(
            [
                merged_masters[feed],
                step.read(Table(feed.master.name, dict(merged_masters[feed].dtypes))),
            ]
        )
    affected_circuits = save(
        find_affected_circuits(circuits, merged_masters), compact=True
    )
    if partition_counts := dict(
        affected_circuits.groupBy(_report_partition_id()).count().collect()
    ):
        if sum(partition_counts.values()) <= _SELECTIVE_SHARE * circuits.count():
            lookups = _prune_lookups(affected_circuits, *lookups)
        updates_df = report_rows(affected_circuits, *lookups, geography)
        step.replace_parts(
            LIVE_REPORT,
            _report_partition_id(),
            partition_counts,
            lambda existing_df: union_by_name(
                [_drop_affected_rows(existing_df, affected_circuits), updates_df]
            ),
        )


def rebuild_live_report(warehouse: Warehouse, geography: DataFrame) -> None:
    """Fully rebuild the live report. Run this initially, and when the geography changes or another job changes its inputs."""
    with warehouse.step() as step:
        report_df = report_rows(*map(step.read, MASTERS), geography)
        step.set_folders(LIVE_REPORT, [])
        step.replace_parts(
            LIVE_REPORT,
            _report_partition_id(),
            range(REPORT_PARTS),
            lambda _: report_df,
        )


def incremental_report_job(geography: DataFrame) -> StreamJob:
    """Build a job that loads all four feeds and merges affected rows into the live report. It replaces the other loads."""
    return build_load_job(
        partial(_update_masters_and_report, geography), "report_upkeep", FEEDS
    )
