"""Test the daily cycle on a small inventory with hand-computed expected results."""

import json
from datetime import date, datetime
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from portledger import tables
from portledger.cli import main
from portledger.plans.backfill import backfill_error_log, run_backfill
from portledger.plans.cycle import JOBS, run_cycle, run_load, run_report, step_name
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES, FEEDS
from portledger.plans.loads import store_errors
from portledger.plans.report_periods import compact_reports, get_report_as_of
from portledger.plans.restore import restore_circuit_master
from portledger.queries.common import create_warehouse, read_feeds
from portledger.sources.parquet import read_table, scan_feed
from portledger.sources.warehouse import Warehouse
from tests.made_up import make_random_inventory, make_small_inventory
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    january,
    create_df,
    write_tables,
)

TODAY, TOMORROW = january(31), date(2024, 2, 1)
STORED_TABLES = (
    *tables.MASTERS,
    *tables.ARCHIVES,
    tables.ERROR_LOG,
    tables.REPORT,
    tables.REPORT_HISTORY,
)


@pytest.fixture(scope="module")
def first_day(spark, small_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("first_day"))
    run_cycle(warehouse, small_dir, TODAY)
    return warehouse


def get_error_counts(warehouse, feed):
    entries = warehouse.read(tables.ERROR_LOG).filter(f"table_name = '{feed.name}'")
    return dict(entries.select("remarks", "occurrences").collect())


@pytest.mark.parametrize(
    ("master", "keys"),
    [
        (
            tables.CIRCUIT_MASTER,
            "S1_E1/1/2/3/N1_PRIMARY S5_E1//2/3/N5_ S6_E1/31a/2//N6_ S7_E2/30///N7_ACTIVE S8_E2/1//4/N8_PASSIVE "
            "_E2/1//-5/N9_SECONDARY S11_E7/1/2/7/N11_PRIMARY S12_e4/1/2/8/N12_PRIMARY",
        ),
        (tables.DEVICE_MASTER, "E1 E2 E4"),
        (
            tables.CORE_MASTER,
            "E1_1/2/3_2 E1_1/2/3_10 E1_1/2/3_4 E1_/2/3_1 E2_1//4_1 E4_/2/8x_1 E1_1/2/_1",
        ),
        (
            tables.CUSTOMER_MASTER,
            "S1_B2_2020-01-01 S1_B1_2021-01-01 S5__2020-01-01 S8_B8_2020-01-01",
        ),
    ],
)
def test_master_keys(first_day, master, keys):
    assert sorted(row[0] for row in first_day.read(master).collect()) == sorted(
        keys.split()
    )


def test_error_log(first_day):
    assert get_error_counts(first_day, CIRCUITS) == {
        "Empty red_group_id": 1,
        "epe_port is not an integer": 3,
        "Role is not in format PRIMARY/SECONDARY/ACTIVE/PASSIVE": 1,
        "Need to be updated for role": 1,
        "Missing epe_card information": 1,
        "Missing role information": 2,
        "Missing service_sla_slg information": 1,
        "Missing physical_group_slg information": 1,
        "primary_no length > 20 digit": 1,
    }
    assert get_error_counts(first_day, DEVICES) == {
        "ip is empty": 1,
        "No matching epe_name": 1,
    }
    assert get_error_counts(first_day, CORES) == {
        "ne_shelf is not an integer": 1,
        "ne_slot is not an integer": 1,
        "ne_port is not an integer": 2,
        "ne_shelf is empty or ?": 1,
        "ne_slot is empty or ?": 1,
        "ne_port is empty or ?": 1,
    }
    assert get_error_counts(first_day, CUSTOMERS) == {
        "Empty service_id": 1,
        "Empty commercial_slg": 2,
        "INACTIVE status and length(service_id) > 12": 4,
        "Empty billing_account_no": 1,
        "Empty customer_account": 1,
        "Status is not Active or Inactive": 1,
    }


def test_report(first_day):
    report = first_day.read(tables.REPORT)
    assert_rows_equal(
        report.select(
            "upe_name",
            "cable_name",
            "core_no",
            "customer_account",
            "zone_code",
            "faulty",
            "remark_code",
        ),
        [
            ("U1", "CA,CB", "10,2,4", "Beta", "Z1", "0", ""),
            ("U5", None, None, None, "Z1", "1", "REMM-IVDB-01488"),
            ("EU6", None, None, None, "Z1", "1", "REMM-IVDB-01487"),
            ("U7", None, None, None, "Z2", "1", "REMM-IVDB-01481"),
            ("U8", None, None, "Theta", "Z2", "1", "REMM-IVDB-01480"),
            ("U9", None, None, None, "Z2", "1", "REMM-IVDB-01478"),
            ("U12", None, None, None, None, "0", ""),
        ],
    )
    cleaned_df = report.filter("upe_name = 'U1'").select(
        "upe_vendor", "epe_vendor", "epe_ip", "updated"
    )
    assert_rows_equal(cleaned_df, [("NOKIA", "NOKIA", "10.0.0.1", jan_timestamp(31))])
    assert first_day.read(tables.REPORT_HISTORY).isEmpty()


def test_archives_contain_raw_rows(spark, first_day, small_dir):
    for feed in FEEDS:
        assert_rows_equal(
            first_day.read(feed.archive),
            read_table(spark, small_dir, feed.table).select(feed.archive.columns),
        )


def test_rerunning_completed_cycle_writes_no_files(spark, first_day, small_dir):
    files = set(Path(first_day.root).rglob("*"))
    run_cycle(Warehouse(spark, first_day.root), small_dir, TODAY)
    assert set(Path(first_day.root).rglob("*")) == files


def test_cycle_resumes_after_partial_failure(
    spark, first_day, warehouse, small_dir, tmp_path
):
    incomplete_dir = write_tables(
        tmp_path / "feeds", make_small_inventory(), without=tables.CORE_FEED
    )
    with pytest.raises(AnalysisException):
        run_cycle(warehouse, incomplete_dir, TODAY)
    assert warehouse.finished_steps() == {
        step_name(TODAY, feed.name) for feed in FEEDS if feed is not CORES
    }

    run_cycle(Warehouse(spark, warehouse.root), small_dir, TODAY)
    for table in STORED_TABLES:
        assert_rows_equal(warehouse.read(table), first_day.read(table))


def test_cores_load_concurrently_with_circuits_but_commit_after_devices(
    spark, first_day, small_dir, tmp_path
):
    cores_started = Event()

    class BlockingWarehouse(Warehouse):
        def new_folder(self, table, prefix):
            if table is CORES.master:
                cores_started.set()
            assert table is not CIRCUITS.master or cores_started.wait(timeout=300)
            return super().new_folder(table, prefix)

    warehouse = BlockingWarehouse(spark, tmp_path / "warehouse")
    with pytest.raises(AnalysisException):
        run_cycle(
            warehouse,
            write_tables(
                tmp_path / "feeds", make_small_inventory(), without=CIRCUITS.table
            ),
            TODAY,
        )
    assert cores_started.is_set() and warehouse.finished_steps() == {
        step_name(TODAY, CUSTOMERS.name)
    }

    cores_started.clear()
    run_cycle(warehouse, small_dir, TODAY)
    assert_rows_equal(warehouse.read(CORES.master), first_day.read(CORES.master))


def test_cli_runs_next_day_cycle(spark, first_day, warehouse, tmp_path, capsys):
    unnamed_device = {"epe_name": "", "ip": "10.0.0.2"}
    existing_customer = make_small_inventory()[tables.CUSTOMER_FEED][7]
    feeds = {
        tables.DEVICE_FEED: [
            {"epe_name": "e1", "ip": "", "updated": jan_timestamp(25)},
            unnamed_device,
            unnamed_device,
        ],
        tables.CUSTOMER_FEED: [
            existing_customer | {"status": "Inactive", "updated": jan_timestamp(24, 23)}
        ],
    }
    export_dir = str(tmp_path / "exported")
    feed_dir = write_tables(tmp_path / "feeds", feeds)
    main(
        [
            "export",
            *[table.name for table in STORED_TABLES],
            "--warehouse",
            first_day.root,
            "--tables",
            export_dir,
        ]
    )
    main(["adopt", "--warehouse", warehouse.root, "--tables", export_dir])
    cycle_args = [
        "cycle",
        "--warehouse",
        warehouse.root,
        "--tables",
        feed_dir,
        "--run-date",
        str(TOMORROW),
    ]
    main([*cycle_args, "--job", DEVICES.name])
    assert warehouse.finished_steps() == {
        step_name(TOMORROW, feed.name) for feed in (CIRCUITS, DEVICES)
    }
    main([*cycle_args, "--source", "the planning system"])
    main(["status", "--warehouse", warehouse.root])

    assert sorted(json.loads(capsys.readouterr().out)["finished"]) == sorted(
        step_name(TOMORROW, job) for job in JOBS
    )
    assert_rows_equal(
        warehouse.read(tables.DEVICE_MASTER).select("epe_name", "ip"),
        [
            ("e1", None),
            ("E2", None),
            ("E4", "10.0.0.9"),
            (None, "10.0.0.2"),
            (None, "10.0.0.2"),
        ],
    )
    assert_rows_equal(
        warehouse.read(tables.ERROR_LOG)
        .exceptAll(first_day.read(tables.ERROR_LOG))
        .select("remarks", "occurrences"),
        [
            ("epe_name is empty", 2),
            ("ip is empty", 1),
            ("INACTIVE status and length(service_id) > 12", 1),
        ],
    )
    assert warehouse.read(tables.DEVICE_ARCHIVE).count() == 9 + 3
    for unchanged_table in (tables.CUSTOMER_MASTER, tables.CUSTOMER_ARCHIVE):
        assert_rows_equal(
            warehouse.read(unchanged_table), first_day.read(unchanged_table)
        )
    assert_rows_equal(
        warehouse.read(tables.REPORT_HISTORY), first_day.read(tables.REPORT)
    )
    assert_rows_equal(
        warehouse.read(tables.REPORT)
        .filter("upe_name = 'U1'")
        .select("remark", "updated"),
        [
            (
                "IP address EPE/NPE not available from the planning system",
                datetime(2024, 2, 1),
            )
        ],
    )


def test_cli_runs_query(spark, configure, small_dir, tmp_path):
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    query_args = [
        "query",
        "quarantine_devices",
        "--tables",
        small_dir,
        "--out",
        str(tmp_path / "lost"),
    ]
    main([*query_args, "--conf", "spark.sql.parquet.compression.codec=zstd"])
    assert list((tmp_path / "lost").glob("*.zstd.parquet"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lost")).drop("epe_name"),
        [
            (3, "sub_shelf"),
            (4, "status"),
            (5, "vendor"),
            (6, "dummy"),
            (7, "ambiguous"),
            (8, "ambiguous"),
        ],
    )


@pytest.mark.parametrize("job", [CORES.name, tables.REPORT.name])
def test_single_job_then_full_cycle_matches_one_cycle(
    first_day, warehouse, small_dir, job
):
    run_cycle(warehouse, small_dir, TODAY, [job])
    run_cycle(warehouse, small_dir, TODAY)
    for table in STORED_TABLES:
        assert_rows_equal(warehouse.read(table), first_day.read(table))


def test_report_is_republished_for_new_run_time_or_new_load(
    spark, warehouse, small_dir
):
    geography, circuits = (
        read_table(spark, small_dir, table)
        for table in (tables.GEOGRAPHY, CIRCUITS.table)
    )
    run_load(
        warehouse, CIRCUITS, circuits.filter("upe_name = 'U1'"), jan_timestamp(31, 6)
    )
    for seq, ip, hour in [(1, "old", 6), (1, "old", 6), (2, "new", 6), (2, "new", 18)]:
        device_df = create_df(
            spark, DEVICES.table, [{"arrival_seq": seq, "epe_name": "E1", "ip": ip}]
        )
        run_load(warehouse, DEVICES, device_df, jan_timestamp(31, hour))
        run_report(warehouse, geography, jan_timestamp(31, hour))
    assert_rows_equal(
        warehouse.read(tables.REPORT).select("epe_ip", "updated"),
        [("new", jan_timestamp(31, 18))],
    )
    assert_rows_equal(
        warehouse.read(tables.REPORT_HISTORY).select("epe_ip"), [("old",), ("new",)]
    )


def test_partial_load_does_not_consume_rows_for_full_load(spark, warehouse):
    devices = create_df(spark, DEVICES.table, [{"epe_name": "E1"}])
    run_load(warehouse, DEVICES, devices, TODAY, [store_errors])
    run_load(warehouse, DEVICES, devices, TODAY)
    assert (
        warehouse.read(DEVICES.master).count()
        == warehouse.read(DEVICES.archive).count()
        == 1
    )


def test_reports_are_reconstructed_from_validity_periods(spark):
    roles = {1: ["a", "a", None], 2: ["a", "a", ""], 5: ["a", None, ""], 6: []}
    reports = create_df(
        spark,
        tables.REPORT,
        [
            {"role": role, "updated": jan_timestamp(d)}
            for d in roles
            for role in roles[d]
        ],
    )
    periods = compact_reports(reports, list(map(january, roles)))
    assert_rows_equal(
        periods.selectExpr("role", "copies", "day(valid_from)", "day(valid_to)"),
        [
            ("a", 2, 1, 5),
            ("a", 1, 5, 6),
            (None, 1, 1, 2),
            (None, 1, 5, 6),
            ("", 1, 2, 6),
        ],
    )
    for day in (1, 5):
        assert_rows_equal(
            get_report_as_of(periods, january(day)).select("role"), zip(roles[day])
        )


def test_rejects_unknown_jobs(warehouse, small_dir):
    with pytest.raises(ValueError, match="nonsense"):
        run_cycle(warehouse, small_dir, TODAY, ["nonsense"])


def test_backfill_matches_daily_cycles(spark, tmp_path):
    inventory = make_random_inventory(seed=2)
    days = [january(day) for day in (20, 21, 22, 28)]

    def write_inputs(name, dates):
        feed_rows = {
            feed.table: [
                row for row in inventory[feed.table] if row["delivery_date"] in dates
            ]
            for feed in FEEDS
        }
        return write_tables(tmp_path / name, inventory | feed_rows)

    full_dir = write_inputs("all", days)
    daily_dirs = {day: write_inputs(str(day), [day]) for day in days}
    daily_warehouse, backfill_warehouse = (
        create_warehouse(spark, full_dir, *tables.MASTERS, tables.CIRCUIT_ARCHIVE)
        for _ in range(2)
    )
    for day in days:
        run_cycle(daily_warehouse, daily_dirs[day], day)

    run_cycle(
        backfill_warehouse,
        daily_dirs[days[0]],
        days[0],
        jobs=[CIRCUITS.name, DEVICES.name],
    )
    inputs = read_feeds(spark, full_dir, FEEDS), read_table(
        spark, full_dir, tables.GEOGRAPHY
    )
    assert run_backfill(backfill_warehouse, *inputs) == days
    assert run_backfill(backfill_warehouse, *inputs) == []
    for table in STORED_TABLES:
        assert_rows_equal(backfill_warehouse.read(table), daily_warehouse.read(table))


def test_backfill_rejects_data_older_than_published_report(
    spark, first_day, awkward_dir
):
    with pytest.raises(ValueError, match="older data"):
        run_backfill(
            first_day,
            read_feeds(spark, awkward_dir, FEEDS),
            read_table(spark, awkward_dir, tables.GEOGRAPHY),
        )


def test_error_log_backfill_rerun_overwrites_only_backfilled_dates(
    spark, warehouse, small_dir
):
    run_cycle(warehouse, small_dir, january(1), jobs=[CORES.name])
    backfill_error_log(warehouse, read_feeds(spark, small_dir, FEEDS))
    first_run_entries = warehouse.read(tables.ERROR_LOG).collect()
    backfill_error_log(warehouse, read_feeds(spark, small_dir, FEEDS))
    assert {entry.run_date for entry in first_run_entries} == {january(1), TODAY}
    assert_rows_equal(warehouse.read(tables.ERROR_LOG), first_run_entries)


def test_backfill_overwrites_dates_in_adopted_error_log(
    spark, first_day, warehouse, small_dir, tmp_path
):
    log_df = first_day.read(tables.ERROR_LOG)
    existing_log_df = log_df.union(log_df.withColumn("run_date", lit(january(1))))
    existing_log_df.write.parquet(str(tmp_path / "log"))
    warehouse.adopt({tables.ERROR_LOG: str(tmp_path / "log")})
    backfill_error_log(warehouse, read_feeds(spark, small_dir, FEEDS))
    assert_rows_equal(warehouse.read(tables.ERROR_LOG), existing_log_df)


def test_already_expired_rows_are_not_written_to_archive(spark, warehouse):
    retained = [jan_timestamp(24), datetime(2030, 1, 1), None]
    expired = [jan_timestamp(23, 23, 59, 59), datetime(1999, 1, 1)]
    run_load(
        warehouse,
        DEVICES,
        create_df(
            spark, DEVICES.table, [{"updated": time} for time in retained + expired]
        ),
        TODAY,
    )
    on_disk_df = scan_feed(
        spark, warehouse.path_of(DEVICES.archive.name), DEVICES.archive
    )
    assert_rows_equal(on_disk_df.select("updated"), [(time,) for time in retained])


def test_restore_does_not_modify_current_master(spark, warehouse):
    versions = [
        {"bandwidth": "3M", "updated": jan_timestamp(15)},
        {"bandwidth": "2M", "updated": jan_timestamp(14)},
        {"bandwidth": "1M"},
    ]
    run_load(warehouse, CIRCUITS, create_df(spark, CIRCUITS.table, versions), TODAY)
    assert_rows_equal(
        restore_circuit_master(warehouse, jan_timestamp(15)).select("bandwidth"),
        [("2M",)],
    )
    assert_rows_equal(
        warehouse.read(tables.CIRCUIT_MASTER).select("bandwidth"), [("3M",)]
    )
