import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from portledger import tables
from portledger.analyses.quarantine import (
    reconcile_row_counts,
    quarantine_rejected_rows,
    compute_row_outcomes,
)
from portledger.plans.feeds import CORES, FEEDS
from portledger.queries.common import load_single_batch
from portledger.queries.quality import feed_row_accounting
from portledger.sources.parquet import empty_table, read_tables, with_origin_hash
from tests.support import assert_rows_equal, frame, january, write_tables


def test_rejected_rows_are_quarantined_unmodified_and_one_duplicate_is_kept(
    spark, warehouse, tmp_path
):
    core = {
        "arrival_seq": 5,
        "ne_id": "e1",
        "ne_shelf": "?",
        "ne_port": "1",
        "cable_name": "FC-1",
    }
    feed_rows = [
        core,
        core,
        core,
        core | {"arrival_seq": 9, "ne_shelf": None},
        core | {"arrival_seq": 1, "ne_port": "?"},
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        {tables.CORE_FEED: feed_rows, tables.DEVICE_MASTER: [{"epe_name": "E1"}]},
    )
    raw_df, devices_df = read_tables(
        spark, data_dir, tables.CORE_FEED, tables.DEVICE_MASTER
    )

    rejected_df = quarantine_rejected_rows(
        warehouse, CORES, with_origin_hash(raw_df), devices_df
    )
    assert rejected_df.columns == [*tables.CORE_FEED.columns, "reason", "kept_seq"]
    assert_rows_equal(
        rejected_df.select("arrival_seq", "ne_shelf", "reason", "kept_seq"),
        [
            *[(5, "?", "duplicate", 5)] * 2,
            (9, None, "duplicate", 5),
            (1, "?", "placeholder_port", None),
        ],
    )


def test_outcomes_use_materialized_keys_without_rescanning_feed_or_devices(
    spark, awkward_dir
):
    raw_df, devices_df = read_tables(
        spark, awkward_dir, tables.CORE_FEED, tables.DEVICE_MASTER
    )
    outcomes_df = compute_row_outcomes(CORES, with_origin_hash(raw_df), devices_df)
    assert not set(outcomes_df.inputFiles()) & {
        *raw_df.inputFiles(),
        *devices_df.inputFiles(),
    }
    assert_rows_equal(
        outcomes_df.select("origin"), with_origin_hash(raw_df).select("origin")
    )


def test_loaded_row_counts_match_merged_row_counts(spark, awkward_dir):
    totals_df = feed_row_accounting(spark, awkward_dir).filter("outcome = 'loaded'")
    masters = {
        feed: load_single_batch(spark, awkward_dir, feed).master(
            feed, empty_table(spark, feed.master)
        )
        for feed in FEEDS
    }
    expected = [(feed.name, master_df.count()) for feed, master_df in masters.items()]
    assert_rows_equal(totals_df.groupBy("table_name").agg(F.sum("feed_rows")), expected)


@pytest.mark.parametrize("accounted_for", [0, 1, 3])
def test_reconciliation_fails_on_row_count_mismatch(spark, accounted_for):
    delivery = ("feed", january(1))
    outcomes_df = frame(
        spark,
        "table_name, delivery_date date, outcome",
        [(*delivery, "loaded")] * accounted_for,
    )
    with pytest.raises(
        SparkRuntimeException, match="unaccounted for in feed 2024-01-01"
    ):
        reconcile_row_counts(
            outcomes_df, frame(spark, "table_name, delivery_date date", [delivery] * 2)
        ).count()
