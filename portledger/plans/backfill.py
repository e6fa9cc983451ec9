"""Backfill missed days in a single job, with the same result as running one daily cycle per delivery date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from portledger.functions.dates import date_array, start_of_day
from portledger.operators.cleaning import union_by_name
from portledger.operators.dedup import to_sorted_csv, one_per_key
from portledger.operators.joins import join_dimension, join_required
from portledger.operators.keys import aggregate_by
from portledger.operators.packing import PackedColumns
from portledger.plans.cycle import JOBS, step_name
from portledger.plans.faults import SOURCE_SYSTEM, with_faults
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, Feed
from portledger.plans.ledger import IngestionLedger
from portledger.plans.loads import (
    Loads,
    append_error_log,
    is_effective_on,
    store_archives,
    store_errors,
    store_loads,
    store_masters,
)
from portledger.plans.report import (
    CABLING_COLUMNS,
    CUSTOMER_COLUMNS,
    DEVICE_COLUMNS,
    DEVICE_JOIN_KEYS,
    PORT_JOIN_KEYS,
    SERVICE_JOIN_KEYS,
    join_device_geography,
    profile_order,
    snapshot_report,
)
from portledger.session import run_concurrently
from portledger.sources.parquet import get_delivery_dates
from portledger.sources.scratch import save
from portledger.sources.warehouse import Step, Warehouse
from portledger.tables import CORE_PORT_KEY, GEOGRAPHY, REPORT, REPORT_HISTORY

_VALIDITY_COLUMNS = ("run_date", "replaced_on")
_JOIN_KEYS = (*SERVICE_JOIN_KEYS, *PORT_JOIN_KEYS)
_CIRCUIT_PAYLOAD = PackedColumns(
    "_circuit",
    [
        name
        for name in CIRCUITS.master.columns
        if name not in (CIRCUITS.key, *_JOIN_KEYS)
    ],
)
_CORE_PAYLOAD = PackedColumns("_core", [*CORE_PORT_KEY, *CABLING_COLUMNS])
_SITE_PAYLOAD = PackedColumns(
    "_site", [*DEVICE_COLUMNS.values(), *GEOGRAPHY.columns[1:]]
)
_MAX_CONCURRENT_REPORTS = 8


def _filter_effective_versions(versions: Column | str, day: Column) -> Column:
    """Filter an array of versions to those effective on ``day``."""
    return F.filter(
        versions,
        lambda version: is_effective_on(
            version["run_date"], version["replaced_on"], day
        ),
    )


def _build_profile_timelines(loads: Loads) -> DataFrame:
    """Collect each service's profile versions that are reported on at least one run date, in order of preference."""
    profiles_df = loads.versions_of(
        CUSTOMERS, "service_id", "customer_ref_id", *CUSTOMER_COLUMNS
    )
    candidates_df = one_per_key(
        profiles_df, ["service_id", *_VALIDITY_COLUMNS], profile_order()
    )
    ranked_profiles = sort_array(
        collect_list(struct(*profile_order(), *CUSTOMER_COLUMNS, *_VALIDITY_COLUMNS))
    )
    reported_profiles = transform(
        date_array(loads.run_dates),
        lambda day: get(_filter_effective_versions("profiles", day), 0),
    )
    services_df = aggregate_by(
        candidates_df, ["service_id"], ranked_profiles.alias("profiles")
    )
    return services_df.withColumn(
        "profiles", sort_array(array_distinct(array_compact(reported_profiles)))
    )


def _build_port_timelines(loads: Loads) -> DataFrame:
    """Build each port's history of comma-separated cabling lists with their effective date ``since``, latest first."""

    def build_list_history(name: str) -> Column:
        change_dates = array_compact(
            array_union(f"{name}.run_date", f"{name}.replaced_on")
        )

        def build_entry(day: Column) -> Column:
            return struct(
                day.alias("since"),
                to_sorted_csv(
                    array_distinct(_filter_effective_versions(name, day)[name])
                ).alias("list"),
            )

        return transform(sort_array(change_dates, asc=False), build_entry)

    version_sets = [
        collect_set(when(isnotnull(name), struct(name, *_VALIDITY_COLUMNS))).alias(name)
        for name in CABLING_COLUMNS
    ]
    ports_df = aggregate_by(
        _CORE_PAYLOAD.unpack(loads.versions_of(CORES, _CORE_PAYLOAD.packed)),
        CORE_PORT_KEY,
        *version_sets,
    )
    return ports_df.withColumns(
        {name: build_list_history(name) for name in CABLING_COLUMNS}
    )


def _build_circuit_timelines(loads: Loads, geography: DataFrame) -> DataFrame:
    """Join each circuit version to the timelines of its service, device and port."""
    sites_df = join_device_geography(
        loads.versions_of(DEVICES, *DEVICE_JOIN_KEYS, *DEVICE_COLUMNS),
        geography,
        also=_VALIDITY_COLUMNS,
    )
    devices_df = aggregate_by(
        sites_df,
        ["epe_name"],
        collect_list(struct(_SITE_PAYLOAD.packed, *_VALIDITY_COLUMNS)).alias("sites"),
    )

    circuits_df = join_dimension(
        loads.versions_of(CIRCUITS, *_JOIN_KEYS, _CIRCUIT_PAYLOAD.packed),
        _build_profile_timelines(loads),
        SERVICE_JOIN_KEYS,
    )
    return _CIRCUIT_PAYLOAD.unpack(
        join_dimension(
            join_required(circuits_df, devices_df, DEVICE_JOIN_KEYS),
            _build_port_timelines(loads),
            PORT_JOIN_KEYS,
        )
    )


def _build_report_rows(timelines_df: DataFrame, source: str) -> DataFrame:
    """Build report rows from circuit timelines, resolving each as of its ``run_date``."""
    day = col("run_date")
    as_of_df = timelines_df.withColumns(
        {
            _SITE_PAYLOAD.name: explode(
                _filter_effective_versions("sites", day)[_SITE_PAYLOAD.name]
            ),
            "profile": get(_filter_effective_versions("profiles", day), 0),
        }
    )
    report_exprs = {
        **{name: col(f"profile.{name}") for name in CUSTOMER_COLUMNS},
        **{
            name: get(F.filter(name, lambda entry: entry["since"] <= day), 0)["list"]
            for name in CABLING_COLUMNS
        },
        "updated": start_of_day(day),
    }
    return with_faults(
        _SITE_PAYLOAD.unpack(as_of_df).withColumns(report_exprs), source
    ).selectExpr(*REPORT.columns)


def build_daily_reports(
    loads: Loads, geography: DataFrame, source: str = SOURCE_SYSTEM
) -> DataFrame:
    """Build the report for every run date, timestamped at midnight on that date.

    Each circuit version is joined once to the timelines of its service, device and port, and only then exploded to
    one row per date. The joins therefore cost about as much for a month as for a day.
    """
    return _build_report_rows(
        loads.on_each_date(_build_circuit_timelines(loads, geography)), source
    )


def _store_reports(step: Step, loads: Loads, geography: DataFrame, source: str) -> None:
    """Write the daily reports. The latest becomes the current report and the rest are appended to the history.

    Each date is written separately from the materialized timelines, since one write would sort the rows of all dates.
    """
    snapshot_report(step)
    timelines_df = save(_build_circuit_timelines(loads, geography), compact=True)

    def write_report(day: date) -> list[str]:
        effective_df = timelines_df.filter(
            is_effective_on(*map(col, _VALIDITY_COLUMNS), lit(day))
        ).withColumn("run_date", lit(day))
        return step.warehouse.write(REPORT, _build_report_rows(effective_df, source))

    write_tasks, report_folders = [
        partial(write_report, day) for day in loads.run_dates
    ], []
    for offset in range(0, len(write_tasks), _MAX_CONCURRENT_REPORTS):
        report_folders += run_concurrently(
            step.spark, *write_tasks[offset : offset + _MAX_CONCURRENT_REPORTS]
        )
    step.add_folders(
        REPORT_HISTORY,
        [folder for folders in report_folders[:-1] for folder in folders],
    )
    step.set_folders(REPORT, report_folders[-1])


def run_backfill(
    warehouse: Warehouse,
    raw_feeds: Mapping[Feed, DataFrame],
    geography: DataFrame,
    source: str = SOURCE_SYSTEM,
) -> list[date]:
    """Run the cycle for each feed delivery date that has no report yet, and return those dates.

    The backfill commits atomically in a single transaction. Rows already consumed by another load are skipped.
    """
    finished_steps = warehouse.finished_steps()
    run_dates = [
        day
        for day in get_delivery_dates(*raw_feeds.values())
        if step_name(day, REPORT.name) not in finished_steps
    ]
    if not run_dates:
        return []
    pending_steps = {
        step_name(day, job) for day in run_dates for job in JOBS
    } - finished_steps
    with warehouse.step(*sorted(pending_steps)) as step:
        ledgers = {feed: IngestionLedger(step, feed) for feed in raw_feeds}
        loaded_dates = [
            run[:10]
            for run, _, job in (name.partition("/") for name in finished_steps)
            if job.startswith(JOBS)
        ]
        latest_date = max(
            [
                *loaded_dates,
                *(str(day) for ledger in ledgers.values() for day in ledger.dates),
            ],
            default="",
        )
        if latest_date > str(run_dates[0]):
            raise ValueError(
                f"Catching up on {run_dates[0]} would put older data over that of {latest_date}"
            )
        pending_dfs, pending_dates = {}, {}
        for feed, ledger in ledgers.items():
            pending_dfs[feed] = ledger.unconsumed(
                raw_feeds[feed].filter(col("delivery_date").isin(run_dates)), run_dates
            )
            pending_dates[feed] = [
                day
                for day in run_dates
                if step_name(day, feed.name) in pending_steps
                and day not in ledger.dates
            ]
            pending_dates[feed] += (
                []
                if pending_dates[feed] == run_dates
                else get_delivery_dates(pending_dfs[feed])
            )

        def store_pending_errors(step: Step, loads: Loads) -> None:
            append_error_log(
                step,
                union_by_name(
                    loads.errors(feed).filter(col("run_date").isin(pending_dates[feed]))
                    for feed in raw_feeds
                ),
            )

        writers = [
            partial(_store_reports, geography=geography, source=source),
            store_masters,
            store_archives,
        ]
        loads = Loads.by_delivery(step.read, pending_dfs, run_dates)
        ledger_tasks = [
            partial(ledger.record, pending_dfs[feed])
            for feed, ledger in ledgers.items()
        ]
        run_concurrently(
            step.spark,
            partial(store_loads, step, loads, [*writers, store_pending_errors]),
            *ledger_tasks,
        )
    return run_dates


def backfill_error_log(
    warehouse: Warehouse, raw_feeds: Mapping[Feed, DataFrame]
) -> None:
    """Write only the error log that daily runs would have produced, overwriting existing entries for those dates."""
    run_dates = get_delivery_dates(*raw_feeds.values())
    with warehouse.step() as step:
        store_errors(
            step,
            Loads.by_delivery(step.read, raw_feeds, run_dates),
            replacing=run_dates,
        )
