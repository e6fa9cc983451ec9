"""Test exactly-once results in the master, error log and archive across redeliveries, split batches and batch/stream handoffs."""

from uuid import uuid4

import pytest

from portledger import tables
from portledger.plans.cycle import run_load
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS
from portledger.plans.ledger import FULL_LOAD_CONSUMER
from portledger.queries import streams_sql
from portledger.queries.common import create_warehouse, stored_rows
from portledger.sources.parquet import read_table
from portledger.sources.warehouse import Warehouse, day_of
from portledger.streaming.loads import load_job
from portledger.streaming.open_dates import LATE_REMARK, late_rows_table
from portledger.streaming.report_upkeep import (
    rebuild_live_report,
    incremental_report_job,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    january,
    read_records,
    run_checks_concurrently,
    create_df,
    write_rows,
)

# Per feed: a key column, a pass-through value column, and the remark of an audit that every synthetic row below fails.
FEED_SPECS = {
    CIRCUITS: ("primary_no", "bandwidth", "Missing role information"),
    DEVICES: ("epe_name", "serial", "ip is empty"),
    CORES: ("core_no", "cable_name", "ne_slot is not an integer"),
    CUSTOMERS: ("service_id", "product", "Empty commercial_slg"),
}


class FeedProducer:
    """Produces rows for one feed from (day, arrival_seq, key) tuples. Each row's value is its key followed by its arrival_seq."""

    def __init__(self, spark, folder, feed):
        self.feed, self.inbox = feed, folder / "inbox"
        self.warehouse = Warehouse(spark, folder / "warehouse", buckets=1)
        if feed is CORES:
            self.warehouse.full_refresh(
                DEVICES.master, create_df(spark, DEVICES.master, [{"epe_name": "E"}])
            )

    def rows(self, rows):
        key_column, value_column, _ = FEED_SPECS[self.feed]
        defaults = {"ne_id": "E", "ne_slot": "x"}
        return [
            defaults
            | {
                "delivery_date": january(d),
                "arrival_seq": n,
                key_column: k,
                value_column: f"{k}{n}",
            }
            for d, n, k in rows
        ]

    def stream(self, *deliveries):
        for rows in deliveries:
            write_rows(
                self.inbox / self.feed.name / uuid4().hex,
                self.feed.table,
                self.rows(rows),
            )
        load_job(self.feed).drain(self.warehouse, str(self.inbox))

    def cycle(self, rows):
        staged_df = create_df(self.warehouse.spark, self.feed.table, self.rows(rows))
        run_load(self.warehouse, self.feed, staged_df, january(31))

    def expect(self, master_values, archive_values, error_counts):
        _, value_column, audit_remark = FEED_SPECS[self.feed]
        assert_rows_equal(
            self.warehouse.read(self.feed.master).select(value_column),
            zip(master_values.split()),
        )
        assert_rows_equal(
            self.warehouse.read(self.feed.archive).select(value_column),
            zip(archive_values.split()),
        )
        assert_rows_equal(self.log(audit_remark), error_counts)
        ledger_folders = self.warehouse.journal.latest().tables[
            f"{self.feed.name}_consumed_by_{FULL_LOAD_CONSUMER}"
        ]
        assert len(ledger_folders) == len(
            set(map(day_of, ledger_folders))
        ), "The ledger keeps one folder per date"

    def log(self, remarks):
        entries = self.warehouse.read(tables.ERROR_LOG).filter(f"remarks = '{remarks}'")
        return entries.selectExpr("day(run_date)", "occurrences")


def sent_twice_and_then_again_with_an_extra_row(source):
    original_rows = [(29, 1, "a"), (29, 2, "b")]
    source.stream(original_rows, original_rows)
    source.expect("a1 b2", "a1 b2", [(29, 2)])
    source.stream([(30, 3, "a")])
    source.stream([*original_rows, (29, 4, "a")])
    source.expect("a3 b2", "a1 b2 a3 a4", [(29, 2), (30, 1)])
    assert_rows_equal(
        source.warehouse.read(late_rows_table(source.feed)).select("arrival_seq"),
        [(4,)],
    )
    assert_rows_equal(source.log(LATE_REMARK), [(29, 1)])
    assert not [
        folder for folder in source.warehouse.retired_folders() if "_open_" in folder
    ]


def a_key_split_over_two_batches(source):
    source.stream([(29, 1, "a"), (30, 3, "a"), (30, 5, "b")])
    source.stream([(30, 4, "a"), (30, 2, "b"), (30, 6, "c")])
    master_values, accepted_count = (
        ("a1 c6", 1) if source.feed is DEVICES else ("a3 b2 c6", 5)
    )
    source.expect(master_values, "a1 a3 b5 a4 b2 c6", [(29, 1), (30, accepted_count)])


def cycles_and_then_a_stream_with_new_rows_on_the_same_date(source):
    staged_rows = [(30, 1, "a"), (31, 2, "b"), (31, 3, "c"), (31, 4, "d")]
    source.cycle(staged_rows[:2])
    source.cycle(staged_rows[:3])
    source.stream(staged_rows)
    source.cycle(staged_rows)
    source.expect("a1 b2 c3 d4", "a1 b2 c3 d4", [(31, 2), (31, 1), (31, 1)])


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sources")
    yield from run_checks_concurrently(
        request,
        lambda case, feed: case(FeedProducer(spark, folder / uuid4().hex, feed)),
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
@pytest.mark.parametrize(
    "case",
    [
        sent_twice_and_then_again_with_an_extra_row,
        a_key_split_over_two_batches,
        cycles_and_then_a_stream_with_new_rows_on_the_same_date,
    ],
)
def test_rows_are_processed_exactly_once(outcome, case, feed):
    outcome(case=case, feed=feed)


def test_duplicate_core_rows_are_counted_but_redeliveries_are_ignored(spark, tmp_path):
    source = FeedProducer(spark, tmp_path, CORES)
    delivery = [(30, 1, "a"), (30, 1, "a")]
    source.stream(delivery, delivery, delivery[:1])
    source.expect("a1", "a1 a1", [(30, 2)])


def test_cores_arriving_before_devices_produce_same_stored_tables(
    spark, awkward_dir, tmp_path
):
    warehouse = create_warehouse(
        spark, awkward_dir, *tables.MASTERS, tables.CIRCUIT_ARCHIVE
    )
    geography = read_table(spark, awkward_dir, tables.GEOGRAPHY)
    rebuild_live_report(warehouse, geography)
    for is_first_batch in (True, False):
        for feed, fraction in {
            CIRCUITS: 0.5,
            DEVICES: 0.3,
            CORES: 0.7,
            CUSTOMERS: 0.1,
        }.items():
            rows = sorted(
                read_records(awkward_dir, feed.table),
                key=lambda row: (row["delivery_date"], row["arrival_seq"]),
            )
            first_batch_seqs = {
                row["arrival_seq"] for row in rows[: int(fraction * len(rows))]
            }
            batch_rows = [
                row
                for row in rows
                if (row["arrival_seq"] in first_batch_seqs) == is_first_batch
            ]
            write_rows(
                tmp_path / feed.name / str(is_first_batch), feed.table, batch_rows
            )
        incremental_report_job(geography).drain(
            Warehouse(spark, warehouse.root), str(tmp_path)
        )
    stored_df = stored_rows(
        warehouse, [*tables.MASTERS, *tables.ARCHIVES, tables.ERROR_LOG]
    )
    assert_matches_sql(stored_df, awkward_dir, streams_sql.DRAIN_ALL_FEEDS)
    assert_matches_sql(
        warehouse.read(tables.LIVE_REPORT),
        awkward_dir,
        streams_sql.STREAM_REPORT_UPKEEP,
    )
