"""Test the shuffle and storage footprint of the loads and the report. All inventory rows are synthetic."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, length, lit, struct

from portledger import tables
from portledger.operators.keys import with_match_columns
from portledger.operators.packing import PackedColumns
from portledger.plans import feeds, report
from portledger.plans.loads import Loads
from portledger.plans.report_periods import compact_reports
from portledger.queries.common import load_single_batch
from portledger.sources.files import OutputFolder
from portledger.sources.parquet import read_tables, write_deliveries
from portledger.sources.scratch import save
from portledger.streaming.deliveries import StreamJob
from portledger.streaming.report_upkeep import find_affected_circuits
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    frame,
    january,
    get_physical_plan,
    create_df,
    write_rows,
)


@pytest.fixture(autouse=True)
def no_broadcast(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_shuffle_widths(df) -> list[int]:
    """Return the number of columns in each shuffle of the physical plan."""
    return [
        int(width)
        for width in re.findall(r"\) Exchange\nInput \[(\d+)\]", get_physical_plan(df))
    ]


def get_compression_codecs(folder) -> set[str]:
    footers = [pq.read_metadata(file) for file in folder.rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the shuffle widths of every DataFrame the test writes to Parquet."""
    widths = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        widths.extend(get_shuffle_widths(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return widths


def test_packed_columns_round_trip_preserves_strings(spark):
    values = [None, "", "null", " a ", '","', "\\", "\0\r\n", "É😀", "007", "[1]"]
    df = frame(spark, "n int, a, b", [(1, a, b) for a in values for b in values])
    packer = PackedColumns.of("texts", df)
    packed_df = packer.pack(df).distinct()
    assert packed_df.columns == ["n", "texts"]
    assert_rows_equal(packer.unpack(packed_df), df)


def test_packed_columns_support_very_long_strings(spark):
    packer = PackedColumns("texts", ["a"])
    df = spark.range(1).selectExpr("repeat('x', 21000000 + int(id)) AS a")
    assert_rows_equal(
        packer.unpack(packer.pack(df).repartition(1)).select(length("a")),
        [(21_000_000,)],
    )


def test_find_affected_circuits_does_not_shuffle_wide_rows(spark):
    circuits = create_df(
        spark,
        tables.CIRCUIT_MASTER,
        [{"red_id": f"on {n}", "epe_name": n} for n in ("e", "F", None)],
    )
    devices = create_df(
        spark, tables.DEVICE_MASTER, [{"epe_name": "E"}, {"epe_name": None}]
    )
    changed_df = devices.withColumn("previous", struct(*report.DEVICE_JOIN_KEYS))
    affected_df = find_affected_circuits(circuits, {feeds.DEVICES: changed_df})
    assert max(get_shuffle_widths(affected_df)) == 2
    assert_rows_equal(affected_df.select("red_id"), [("on e",)])


@pytest.mark.parametrize(("runs", "shuffles"), [(32, 1), (70, 2)])
def test_compact_reports_shuffles_distinct_rows_once_per_date_block(
    spark, runs, shuffles
):
    times = [jan_timestamp(1) + timedelta(days=2 * run) for run in range(runs)]
    dates = [time.date() for time in times]
    rows = [{"role": "a", "updated": time} for time in times + times[5:-2]]
    rows += [{"role": "A", "updated": time} for time in times[:30] + times[31:]]
    periods = compact_reports(create_df(spark, tables.REPORT, rows), dates)
    assert len(get_shuffle_widths(periods)) == shuffles
    expected = [
        ("a", 1, dates[0], dates[5]),
        ("a", 2, dates[5], dates[-2]),
        ("a", 1, dates[-2], None),
    ]
    expected += [("A", 1, dates[0], dates[30]), ("A", 1, dates[31], None)]
    assert_rows_equal(
        periods.select("role", "copies", "valid_from", "valid_to"), expected
    )


@pytest.mark.parametrize(
    "feed", [feeds.CIRCUITS, feeds.CORES], ids=lambda feed: feed.name
)
def test_new_deliveries_are_not_shuffled_when_batched_with_redelivery(
    warehouse, tmp_path, written, feed
):
    received = []

    def record_batch(_, deliveries):
        received.append(
            (
                deliveries.dates[feed],
                [row.arrival_seq for row in deliveries.rows[feed].collect()],
            )
        )

    for batch_id, days in enumerate([[20], [20, 21]]):
        rows = [{"arrival_seq": day, "delivery_date": january(day)} for day in days]
        write_rows(tmp_path / feed.name / str(batch_id), feed.table, rows)
        StreamJob("take", {feed: feed.table.columns}, record_batch).drain(
            warehouse, str(tmp_path)
        )
    assert received == [([january(20)], [20]), ([january(21)], [21])]
    assert max(written, default=0) <= 3


def test_cores_are_not_shuffled_when_devices_exceed_broadcast_threshold(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    devices = spark.range(50_000).selectExpr("'E' || id AS epe_name")
    cores = spark.range(50_000).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'lost' ELSE 'e' || id END AS ne_id"
    )
    cores = cores.withColumns(
        dict.fromkeys(["ne_shelf", "ne_slot", "ne_port", "core_no"], lit("1"))
    )
    accepted_df = Loads.on_date(
        lambda _: devices, {feeds.CORES: cores}, january(31)
    ).accepted(feeds.CORES)
    assert get_shuffle_widths(accepted_df) == []
    assert accepted_df.count() == 49_998


def test_bucketed_merge_shuffles_packed_rows(spark, awkward_dir):
    loads = load_single_batch(spark, awkward_dir, feeds.CIRCUITS)
    stored_df = with_match_columns(loads.masters(tables.CIRCUIT_MASTER), ["red_id"])
    merged_df = loads.master(feeds.CIRCUITS, stored_df, buckets=8)
    assert max(get_shuffle_widths(merged_df)) <= 6
    assert_rows_equal(merged_df, loads.master(feeds.CIRCUITS))


def test_append_by_day_avoids_shuffle_and_small_files(
    spark, warehouse, tmp_path, written
):
    table = tables.Table("arrivals", tables.ARRIVAL_COLUMNS)
    path = str(tmp_path / "100% sent")
    date_expr = "date_add(DATE '2024-01-20', int(id % 2)) AS delivery_date"
    spark.range(0, 40, 1, 4).selectExpr("id AS arrival_seq", date_expr).write.parquet(
        path
    )
    with warehouse.step() as step:
        step.append_by_day(table, spark.read.parquet(path), col("delivery_date"))
    assert written == []
    assert len(warehouse.read(table).inputFiles()) == 2
    assert_rows_equal(warehouse.read(table), spark.read.parquet(path))


@pytest.mark.parametrize(("dates", "shuffles", "count"), [(5, 1, 3), (40, 2, 4)])
def test_column_subset_versions_preserve_values_on_each_date(
    spark, dates, shuffles, count
):
    deliveries = [(1, "10M"), (1, "too late"), (2, "10M"), (3, None), (5, "10M")]
    raw_df = create_df(
        spark,
        tables.CIRCUIT_FEED,
        [{"delivery_date": january(d), "bandwidth": b} for d, b in deliveries],
    )
    run_dates = [january(1) + timedelta(days=day) for day in range(dates)]
    loads = Loads.by_delivery(
        lambda master: create_df(spark, master, []), {feeds.CIRCUITS: raw_df}, run_dates
    )
    versions = loads.versions_of(feeds.CIRCUITS, "bandwidth")
    assert (len(get_shuffle_widths(versions)), versions.count()) == (shuffles, count)
    expected = [
        (day, None if day in (january(3), january(4)) else "10M") for day in run_dates
    ]
    assert_rows_equal(loads.on_each_date(versions), expected)


def test_masters_are_zstd_compressed_and_sorted_by_key(spark, warehouse, tmp_path):
    names, warehouse.buckets = [f"E{number:02}" for number in range(20)], 1
    devices = create_df(
        spark, tables.DEVICE_MASTER, [{"epe_name": name} for name in reversed(names)]
    ).coalesce(1)
    warehouse.full_refresh(tables.DEVICE_MASTER, devices)
    with warehouse.step() as step:
        step.merge(tables.DEVICE_MASTER, "epe_name", lambda *_: devices)
    assert [
        row.epe_name for row in warehouse.read(tables.DEVICE_MASTER).collect()
    ] == names
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_feed_copies_are_zstd_compressed(spark, tmp_path):
    cores = create_df(spark, tables.CORE_FEED, [{"ne_id": "E1"}])
    write_deliveries(cores, str(tmp_path / "inbox"))
    assert_rows_equal(
        save(cores, OutputFolder(spark, str(tmp_path), "batch"), compact=True), cores
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_report_packs_non_join_columns_before_shuffle(spark, awkward_dir):
    report_df = report.report_rows(
        *read_tables(spark, awkward_dir, *tables.MASTERS, tables.GEOGRAPHY)
    )
    assert max(get_shuffle_widths(report_df)) <= 15
