"""Test that streaming results do not depend on micro-batch boundaries, late arrivals or redelivery."""

import os

import pytest

from portledger import tables
from portledger.plans.cycle import run_load
from portledger.plans.feeds import CIRCUITS, CORES, DEVICES, FEEDS
from portledger.queries import cycles_sql, streams_sql
from portledger.queries.common import create_warehouse, read_feeds
from portledger.sources.parquet import read_table, write_deliveries
from portledger.sources.warehouse import Warehouse
from portledger.streaming import report_upkeep
from portledger.streaming.circuit_moves import CIRCUIT_MOVES, CIRCUIT_MOVES_JOB
from portledger.streaming.core_match import (
    CORE_MATCH_JOB,
    OPEN_MATCHES,
    RECENT_CORES,
    core_matches,
)
from portledger.streaming.core_quality import CORE_QUALITY, CORE_QUALITY_JOB
from portledger.streaming.early_cores import (
    EARLY_CORES_JOB,
    PENDING_CORES,
    RELEASED_CORES,
    early_cores,
)
from portledger.streaming.loads import load_job
from portledger.streaming.replay import replay
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    jan_timestamp,
    january,
    run_checks_concurrently,
    create_df,
    write_tables,
)

PORT = dict(
    zip(tables.CIRCUIT_PORT_KEY + tables.CORE_PORT_KEY, ["E1", "1", "2", "3"] * 2)
)
JOBS = {
    "load": (
        load_job(CIRCUITS),
        lambda warehouse: warehouse.read(tables.CIRCUIT_MASTER),
        streams_sql.DRAIN_UPE_FEED,
    ),
    "moves": (
        CIRCUIT_MOVES_JOB,
        lambda warehouse: warehouse.read(CIRCUIT_MOVES),
        streams_sql.STREAM_CIRCUIT_MOVES,
    ),
    "quality": (
        CORE_QUALITY_JOB,
        lambda warehouse: warehouse.read(CORE_QUALITY),
        streams_sql.STREAM_CORE_QUALITY_HOURLY,
    ),
    "match": (CORE_MATCH_JOB, core_matches, streams_sql.STREAM_CIRCUIT_CORE_MATCH),
    "early": (EARLY_CORES_JOB, early_cores, streams_sql.STREAM_PARK_EARLY_CORES),
}


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes a January delivery to the inbox, then runs a job from persisted state only."""

    def deliver_and_drain(job, warehouse, feed, day, *rows):
        delivery_df = create_df(
            spark, feed.table, [row | {"delivery_date": january(day)} for row in rows]
        )
        write_deliveries(delivery_df, str(tmp_path / "inbox" / feed.name))
        job.drain(Warehouse(spark, warehouse.root), str(tmp_path / "inbox"))

    return deliver_and_drain


@pytest.fixture(scope="module")
def outcome(request, spark, awkward_dir):
    def check(name):
        job, read_result, sql = JOBS[name]
        warehouse = create_warehouse(spark, awkward_dir, *tables.MASTERS)
        replay(job, warehouse, read_feeds(spark, awkward_dir, job.reads), sittings=31)
        assert_matches_sql(read_result(warehouse), awkward_dir, sql)

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_with_one_batch_per_delivery(outcome, name):
    outcome(name=name)


def test_incremental_report_with_bucketed_masters(spark, awkward_dir):
    warehouse = Warehouse(
        spark, create_warehouse(spark, awkward_dir, *tables.MASTERS).root, buckets=3
    )
    geography_df = read_table(spark, awkward_dir, tables.GEOGRAPHY)
    report_upkeep.rebuild_live_report(warehouse, geography_df)
    replay(
        report_upkeep.incremental_report_job(geography_df),
        warehouse,
        read_feeds(spark, awkward_dir, FEEDS),
        sittings=4,
    )
    assert_matches_sql(
        warehouse.read(tables.LIVE_REPORT),
        awkward_dir,
        streams_sql.STREAM_REPORT_UPKEEP,
    )
    assert_matches_sql(
        warehouse.read(tables.DEVICE_MASTER), awkward_dir, streams_sql.DRAIN_EPE_FEED
    )
    assert_matches_sql(
        warehouse.read(tables.ERROR_LOG), awkward_dir, cycles_sql.BACKFILL_ERROR_LOG
    )


def test_redelivery_is_idempotent_but_supplemental_rows_are_loaded(warehouse, send):
    job = load_job(DEVICES)
    delivery = [{"epe_name": "E1"}, {"epe_name": ""}]
    send(job, warehouse, DEVICES, 30, *delivery)
    snapshot = warehouse.journal.latest()
    send(job, warehouse, DEVICES, 30, *delivery)
    assert warehouse.journal.latest() == snapshot

    send(job, warehouse, DEVICES, 30, {"arrival_seq": 3, "epe_name": "E2"})
    assert_rows_equal(
        warehouse.read(tables.DEVICE_MASTER).select("epe_name"),
        [("E1",), (None,), ("E2",)],
    )


def test_alternating_streaming_and_batch_loads_process_each_delivery_once(
    spark, warehouse, send
):
    blank_name_row = {"epe_name": ""}
    run_load(
        warehouse,
        DEVICES,
        create_df(
            spark, DEVICES.table, [blank_name_row | {"delivery_date": january(20)}]
        ),
        jan_timestamp(20),
    )
    send(load_job(DEVICES), warehouse, DEVICES, 20, blank_name_row)
    send(load_job(DEVICES), warehouse, DEVICES, 21, blank_name_row | {"arrival_seq": 2})
    second_row = blank_name_row | {"arrival_seq": 2, "delivery_date": january(21)}
    run_load(
        warehouse, DEVICES, create_df(spark, DEVICES.table, [second_row]), january(21)
    )
    send(
        load_job(DEVICES, CORES),
        warehouse,
        DEVICES,
        22,
        blank_name_row | {"arrival_seq": 3},
    )
    assert warehouse.read(tables.DEVICE_MASTER).count() == 3


def test_archive_is_purged_as_delivery_date_advances(warehouse, send):
    job = load_job(DEVICES)
    send(
        job,
        warehouse,
        DEVICES,
        20,
        {"updated": jan_timestamp(13)},
        {"updated": jan_timestamp(14)},
        {"updated": jan_timestamp(12, 23)},
    )
    assert_rows_equal(
        warehouse.read(DEVICES.archive).select("updated"),
        [(jan_timestamp(13),), (jan_timestamp(14),)],
    )
    send(job, warehouse, DEVICES, 21, {"arrival_seq": 4})
    assert_rows_equal(
        warehouse.read(DEVICES.archive).select("updated"),
        [(jan_timestamp(14),), (None,)],
    )


def test_running_stream_picks_up_new_deliveries(spark, warehouse, tmp_path):
    query = CIRCUIT_MOVES_JOB.start(
        warehouse, str(tmp_path / "inbox"), every="1 second"
    )
    try:
        for seq, port in enumerate(["3", "4"]):
            row = PORT | {"arrival_seq": seq, "primary_no": "LN", "epe_port": port}
            write_deliveries(
                create_df(spark, CIRCUITS.table, [row]),
                str(tmp_path / "inbox" / CIRCUITS.name),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.read(CIRCUIT_MOVES), [(1, january(31), "ln", "e1/1/2/3", "e1/1/2/4")]
    )


def test_delivery_with_old_modification_time_is_not_skipped(
    spark, warehouse, send, tmp_path
):
    job = load_job(DEVICES)
    old_dir = tmp_path / "inbox" / DEVICES.name / "old"
    send(job, warehouse, DEVICES, 30, {"epe_name": "E1"})
    create_df(
        spark, DEVICES.table, [{"arrival_seq": 2, "epe_name": "E2"}]
    ).write.parquet(str(old_dir))
    for file in old_dir.iterdir():
        os.utime(file, (jan_timestamp(1).timestamp(),) * 2)
    job.drain(warehouse, str(tmp_path / "inbox"))
    assert warehouse.read(tables.DEVICE_MASTER).count() == 2


def test_duplicates_across_batches_are_counted_once(warehouse, send):
    job = CORE_QUALITY_JOB
    invalid_row = {
        "arrival_seq": 1,
        "ne_port": "8x",
        "updated": jan_timestamp(10, 5, 59),
    }
    send(job, warehouse, CORES, 20, invalid_row, invalid_row)
    send(
        job, warehouse, CORES, 30, {"arrival_seq": 2, "updated": jan_timestamp(31, 23)}
    )
    send(
        job,
        warehouse,
        CORES,
        20,
        invalid_row,
        {"arrival_seq": 3, "updated": jan_timestamp(10, 5)},
    )
    assert_rows_equal(
        warehouse.read(CORE_QUALITY),
        [(jan_timestamp(10, 5), 2, 0, 0, 1), (jan_timestamp(31, 23), 1, 0, 0, 0)],
    )


def test_row_redelivered_after_a_month_is_counted_once(warehouse, send):
    job = CORE_QUALITY_JOB
    invalid_row = {"arrival_seq": 1, "ne_port": "8x", "updated": jan_timestamp(1)}
    send(job, warehouse, CORES, 1, invalid_row)
    send(job, warehouse, CORES, 31, {"arrival_seq": 2})
    send(
        job,
        warehouse,
        CORES,
        1,
        invalid_row,
        {"arrival_seq": 3, "updated": jan_timestamp(1)},
    )
    assert_rows_equal(warehouse.read(CORE_QUALITY), [(jan_timestamp(1), 2, 0, 0, 1)])


def test_pending_core_is_released_once_with_all_columns(warehouse, send):
    core = {"arrival_seq": 7, "ne_id": "e1", "cable_name": "FC-1"}
    send(EARLY_CORES_JOB, warehouse, CORES, 20, core, core)
    send(
        EARLY_CORES_JOB, warehouse, DEVICES, 21, {"epe_name": "E1"}, {"epe_name": "E1"}
    )
    assert warehouse.read(PENDING_CORES).count() == 1
    for day in (22, 23):
        send(
            EARLY_CORES_JOB,
            warehouse,
            DEVICES,
            day,
            {"arrival_seq": day, "epe_name": "E1"},
        )
    assert warehouse.read(PENDING_CORES).isEmpty()
    assert_rows_equal(
        warehouse.read(RELEASED_CORES).select("cable_name", "released_on"),
        [("FC-1", january(22))],
    )


def test_matches_wait_for_lagging_feed_before_state_eviction(warehouse, send):
    for feed, day in [
        (CIRCUITS, 10),
        (CIRCUITS, 25),
        (CORES, 12),
        (CORES, 13),
        (CIRCUITS, 26),
    ]:
        send(CORE_MATCH_JOB, warehouse, feed, day, PORT | {"arrival_seq": day})
    assert_rows_equal(
        core_matches(warehouse), [(10, 1, january(12)), (25, 0, None), (26, 0, None)]
    )
    assert_rows_equal(
        warehouse.read(OPEN_MATCHES).select("arrival_seq"), [(25,), (26,)]
    )
    assert warehouse.read(RECENT_CORES).isEmpty()


def test_incremental_report_rebuilds_only_affected_circuits(
    spark, send, tmp_path, monkeypatch
):
    devices = [{"epe_name": name, "ip": "10.0.0.1"} for name in ("E1", "E2", "E3")]
    inventory = {
        tables.CIRCUIT_MASTER: [
            PORT | {"red_id": name, "epe_name": name}
            for name in ("E1", "E2", "E3", "E4")
        ],
        tables.DEVICE_MASTER: devices,
        tables.CORE_MASTER: [
            PORT | {"flash_id": "E1_1/2/3_1", "ne_id": "E2", "core_no": "1"}
        ],
    }
    data_dir = write_tables(tmp_path / "tables", inventory)
    warehouse = create_warehouse(spark, data_dir, *tables.MASTERS)
    geography_df = read_table(spark, data_dir, tables.GEOGRAPHY)
    report_upkeep.rebuild_live_report(warehouse, geography_df)
    job = report_upkeep.incremental_report_job(geography_df)
    rebuilt_ids = []
    original_report_rows = report_upkeep.report_rows

    def record_rebuilt_ids(circuits_df, *lookups):
        rebuilt_ids.append({row.red_id for row in circuits_df.collect()})
        return original_report_rows(circuits_df, *lookups)

    monkeypatch.setattr(report_upkeep, "report_rows", record_rebuilt_ids)
    before = warehouse.journal.latest().tables
    send(
        job,
        warehouse,
        DEVICES,
        20,
        devices[0],
        devices[1] | {"ptt": "not shown"},
        {"epe_name": "E4"},
    )
    after = warehouse.journal.latest().tables
    report_name = tables.LIVE_REPORT.name
    assert [
        master for master in tables.MASTERS if after[master.name] != before[master.name]
    ] == [DEVICES.master]
    assert (
        len(set(after[report_name]) - set(before[report_name])) == 1
        and len(set(after[report_name]) & set(before[report_name])) >= 2
    )
    send(job, warehouse, CORES, 21, PORT | {"core_no": "1"})
    assert rebuilt_ids == [{"E4"}, {"E1", "E2"}]
    assert_rows_equal(
        warehouse.read(tables.LIVE_REPORT).select("red_id", "core_no", "faulty"),
        [("E1", "1", "0"), ("E2", None, "0"), ("E3", None, "0"), ("E4", None, "1")],
    )
