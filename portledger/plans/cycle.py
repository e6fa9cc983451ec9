"""The daily cycle: four loads in dependency order, followed by the report.

A run is identified by its date, or by its timestamp if there are several per day. Each job is one warehouse
transaction. Loads are incremental: they read staged rows that are not yet consumed and never modify the feed files.
A rerun processes only unfinished jobs and newly staged data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from portledger.plans.faults import SOURCE_SYSTEM
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS, Feed
from portledger.plans.ledger import FULL_LOAD_CONSUMER, IngestionLedger
from portledger.plans.loads import (
    ALL_OUTPUT_WRITERS,
    Loads,
    MasterReader,
    OutputWriter,
    get_consumer_name,
    store_loads,
)
from portledger.plans.report import publish_report
from portledger.session import run_concurrently
from portledger.sources.parquet import get_delivery_dates, read_table
from portledger.sources.warehouse import Step, Warehouse
from portledger.tables import GEOGRAPHY, REPORT, Table

# The device audit needs the updated circuit master, and the core load the updated device master. No load reads customers.
LOAD_CHAINS = ((CIRCUITS, DEVICES, CORES), (CUSTOMERS,))
JOBS = (*(feed.name for chain in LOAD_CHAINS for feed in chain), REPORT.name)

Run = date | datetime


def _to_datetime(run: Run) -> datetime:
    return run if isinstance(run, datetime) else datetime.combine(run, time())


def step_name(run: Run, job: str) -> str:
    return f"{_to_datetime(run).isoformat().removesuffix('T00:00:00')}/{job}"


def _count_loaded_batches(finished_steps: Collection[str], base_name: str) -> int:
    return sum(name.partition("#")[0] == base_name for name in finished_steps)


def _write_load(
    step: Step,
    read_master: MasterReader,
    feed: Feed,
    raw: DataFrame,
    run: Run,
    outputs: Sequence[OutputWriter] = ALL_OUTPUT_WRITERS,
) -> None:
    consumer = get_consumer_name(outputs)
    base_name = step_name(
        run, feed.name if consumer == FULL_LOAD_CONSUMER else f"{feed.name}-{consumer}"
    )
    prior_batch_count = _count_loaded_batches(step.finished_before, base_name)
    ledger = IngestionLedger(step, feed, consumer)
    delivery_dates = (
        get_delivery_dates(raw) if prior_batch_count or ledger.dates else []
    )
    pending_df = ledger.unconsumed(raw, delivery_dates)
    pending_dates = (
        get_delivery_dates(pending_df)
        if ledger.dates & set(delivery_dates)
        else delivery_dates
    )
    if pending_dates or not prior_batch_count:
        step.names += (
            f"{base_name}#{prior_batch_count + 1}" if prior_batch_count else base_name,
        )
    if pending_dates or not (prior_batch_count or delivery_dates):
        loads = Loads.on_date(read_master, {feed: pending_df}, _to_datetime(run).date())
        run_concurrently(
            step.spark,
            partial(store_loads, step, loads, outputs),
            partial(ledger.record, pending_df, pending_dates),
        )


def run_load(
    warehouse: Warehouse,
    feed: Feed,
    raw: DataFrame,
    run: Run,
    outputs: Sequence[OutputWriter] = ALL_OUTPUT_WRITERS,
) -> None:
    """Load the unconsumed rows of ``raw`` as one batch. No data changes if all rows are already consumed.

    A load with a subset of ``outputs`` is tracked as a separate consumer, so the full load still processes its rows.
    """
    with warehouse.step() as step:
        _write_load(step, step.read, feed, raw, run, outputs)


def _read_master_after_device_load(
    step: Step, raw: DataFrame, run: Run, master: Table
) -> DataFrame:
    """Read a master as of the transaction's start. For the device master, also merge in the new rows of ``raw``."""
    if master is not DEVICES.master:
        return step.read(master)
    ledger = IngestionLedger(step, DEVICES)
    pending_df = ledger.unconsumed(raw, get_delivery_dates(raw) if ledger.dates else [])
    return Loads.on_date(
        step.read, {DEVICES: pending_df}, _to_datetime(run).date()
    ).master(DEVICES)


def run_report(
    warehouse: Warehouse, geography: DataFrame, run: Run, source: str = SOURCE_SYSTEM
) -> None:
    """Publish the report with the run's timestamp, unless this run already published it and has loaded nothing since."""
    finished_steps = warehouse.finished_steps()
    batch_count = sum(
        _count_loaded_batches(finished_steps, step_name(run, feed.name))
        for feed in FEEDS
    )
    report_step_name = step_name(run, REPORT.name) + (
        "" if batch_count == len(FEEDS) else f"#after-{batch_count}-loads"
    )
    if report_step_name not in finished_steps:
        with warehouse.step(report_step_name) as step:
            publish_report(step, geography, _to_datetime(run), source)


def run_jobs(
    warehouse: Warehouse,
    read_input: Callable[[Table], DataFrame],
    run: Run,
    jobs: Collection[str] = JOBS,
    source: str = SOURCE_SYSTEM,
) -> None:
    """Run ``jobs`` and their upstream jobs in dependency order, reading the feeds and geography with ``read_input``."""
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown_jobs)}; choose from {', '.join(JOBS)}"
        )

    def write_cores(step: Step) -> None:
        read_master = partial(
            _read_master_after_device_load, step, read_input(DEVICES.table), run
        )
        _write_load(step, read_master, CORES, read_input(CORES.table), run)

    def run_chain(chain: Sequence[Feed]) -> None:
        if CORES in chain:
            # The core load is the largest. It derives the new device master itself so it can run concurrently, and commits last.
            with warehouse.step() as step:
                run_concurrently(
                    warehouse.spark,
                    partial(run_chain, chain[:-1]),
                    partial(write_cores, step),
                )
        else:
            for feed in chain:
                run_load(warehouse, feed, read_input(feed.table), run)

    def get_required_feeds(chain: Sequence[Feed]) -> Sequence[Feed]:
        requested_positions = [
            position
            for position, feed in enumerate(chain, 1)
            if feed.name in jobs or REPORT.name in jobs
        ]
        return chain[: max(requested_positions, default=0)]

    run_concurrently(
        warehouse.spark,
        *[partial(run_chain, get_required_feeds(chain)) for chain in LOAD_CHAINS],
    )
    if REPORT.name in jobs:
        run_report(warehouse, read_input(GEOGRAPHY), run, source)


def run_cycle(
    warehouse: Warehouse,
    feed_dir: str,
    run: Run,
    jobs: Collection[str] = JOBS,
    source: str = SOURCE_SYSTEM,
) -> None:
    """Run the cycle on the tables in ``feed_dir``, optionally limited to ``jobs`` and their dependencies."""
    run_jobs(
        warehouse, partial(read_table, warehouse.spark, feed_dir), run, jobs, source
    )
