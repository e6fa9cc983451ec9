"""Test physical plan properties that do not affect results but determine whether a job scales."""

import re
from datetime import date
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from portledger import tables
from portledger.analyses import resilience
from portledger.operators import dedup, joins, paths, rules, similarity
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS
from portledger.plans.loads import Loads
from portledger.queries import steps, streams_sql
from portledger.queries.common import load_single_batch
from portledger.sources.parquet import (
    get_delivery_dates,
    empty_table,
    read_table,
    table_path,
)
from portledger.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    get_physical_plan,
    sample_dir,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_feed_audits_share_one_column_pruned_scan(spark):
    cores_df = read_table(spark, sample_dir("sf0.001"), CORES.table)
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(rules.count_violations(cores_df, CORES.rules())),
    )
    assert scans == ["ne_shelf:string,ne_slot:string,ne_port:string"]


def test_retention_filter_is_pushed_down(spark):
    assert "GreaterThanOrEqual(updated" in get_physical_plan(
        steps.apply_retention(spark, sample_dir("sf0.001"))
    )


@pytest.mark.parametrize("feed", [CIRCUITS, CUSTOMERS], ids=lambda feed: feed.name)
def test_merge_shuffles_feed_and_master_once_each(spark, configure, feed):
    configure(NO_BROADCAST)
    assert (
        get_physical_plan(
            load_single_batch(spark, sample_dir("sf0.001"), feed).master(feed)
        ).count("hashpartitioning")
        == 2
    )


def test_bucketed_master_keeps_buckets_and_is_not_reshuffled(
    spark, configure, awkward_dir, tmp_path
):
    configure(NO_BROADCAST)
    warehouse = Warehouse(spark, tmp_path / "it's bucketed")
    warehouse.adopt({CIRCUITS.master: table_path(awkward_dir, CIRCUITS.master)})
    raw_df = read_table(spark, awkward_dir, CIRCUITS.table)
    shuffle_counts = []

    def merge_delivery(day, stored, buckets):
        loads = Loads.on_date(
            warehouse.read, {CIRCUITS: raw_df.filter(col("delivery_date") == day)}, day
        )
        shuffle_counts.append(
            get_physical_plan(loads.master(CIRCUITS, stored, buckets)).count(
                "hashpartitioning"
            )
        )
        return loads.master(CIRCUITS, stored, buckets)

    empty_day = date(2024, 2, 1)
    days = [empty_day, *get_delivery_dates(raw_df), empty_day]
    settings = [
        (8, None, 8),
        (8, None, 8),
        (5, None, 8),
        (13, None, 8),
        (8, 5, 5),
        *[(8, None, 5)] * 3,
    ]
    for day, (num_partitions, warehouse.buckets, num_files) in zip(
        days, settings, strict=True
    ):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        with warehouse.step() as step:
            master_df = step.merge(
                CIRCUITS.master, CIRCUITS.key, partial(merge_delivery, day)
            )
        assert len(master_df.inputFiles()) == num_files
    # The batch is shuffled once, or twice if the partition and bucket counts differ. Other shuffles are of the master.
    batch_shuffles = [
        1 + (num_partitions != num_files) for num_partitions, _, num_files in settings
    ]
    assert [total - batch for total, batch in zip(shuffle_counts, batch_shuffles)] == [
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]
    assert_matches_sql(
        warehouse.read(CIRCUITS.master), awkward_dir, streams_sql.DRAIN_UPE_FEED
    )


def test_deduplication_applies_partial_limit_before_shuffle(spark):
    df = spark.range(9).selectExpr("id", "id % 2 AS key")
    assert ", 1, Partial" in get_physical_plan(dedup.one_per_key(df, ["key"], ["id"]))


@pytest.mark.parametrize(
    "join",
    [
        joins.join_required,
        joins.keep_referenced,
        joins.drop_referenced,
        lambda *args: joins.mark_referenced(*args, "found"),
        lambda *args: joins.join_aggregated(*args, ["value"]),
        lambda *args: joins.join_first_match(*args, ["value"]),
        lambda df, _, keys: joins.drop_ambiguous_keys(df, keys),
    ],
    ids=["required", "keep", "drop", "mark", "aggregated", "one_per_key", "ambiguous"],
)
def test_skewed_join_key_is_split_across_tasks(spark, configure, join):
    configure(NO_BROADCAST | SMALL_PARTITIONS)
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "'k' || if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join(
        skewed_df,
        spark.range(9_000).selectExpr("'K' || id AS key", "string(id) AS value"),
        ["key"],
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_exploded_names_are_not_broadcast(spark):
    names_df = spark.range(100).selectExpr("'epe-' || id")
    assert "Broadcast" not in get_physical_plan(
        similarity.find_one_edit_matches(names_df, names_df)
    )


@pytest.mark.parametrize("crowded", [1, 2, 3])
def test_skewed_ports_do_not_cause_quadratic_join(spark, crowded):
    """Joining one skewed port's services to its cables would yield ten billion rows. Each also has a unique port."""
    size = 100_000
    port_columns = dict.fromkeys(
        tables.CIRCUIT_PORT_KEY + tables.CORE_PORT_KEY, col("port")
    )
    port_expr = f"explode(array_append(CAST(sequence(1, {crowded}) AS array<string>), 'own ' || id)) AS port"
    df = (
        spark.range(size)
        .selectExpr("string(id) red_group_id", "string(id) cable_name", port_expr)
        .withColumns(port_columns)
    )
    circuits_df = df.withColumn("role", explode(lit(["PRIMARY", "SECONDARY"])))

    impact_df = resilience.compute_cable_cut_impact(
        circuits_df, df, empty_table(spark, tables.CUSTOMER_MASTER)
    )
    assert_rows_equal(
        impact_df.groupBy(impact_df.columns[1:]).count(),
        [(2 * size * crowded + 2, size, 1, 0, size)],
    )
    redundancy_df = resilience.check_redundancy(circuits_df, df)
    assert_rows_equal(
        redundancy_df.groupBy(redundancy_df.columns[1:]).count(),
        [(*[crowded + 1] * 3, size, "same_device", size)],
    )


def test_bucket_of_long_names_with_common_prefix_is_spread_across_tasks(
    spark, monkeypatch
):
    original_meetings = similarity._meetings
    partition_sizes = []

    def record_partition_sizes(*args):
        partition_sizes.extend(
            row[1]
            for row in original_meetings(*args)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_meetings(*args)

    monkeypatch.setattr(similarity, "_meetings", record_partition_sizes)
    # Each name has 29 unique trigrams and may miss 29, so all share exactly one signature, which cannot be extended.
    prefix = "".join(map(chr, range(0x400, 0x400 + 120)))
    names = [
        (prefix + "".join(chr(0x4E00 + 29 * index + offset) for offset in range(29)),)
        for index in range(300)
    ]
    assert similarity.find_similar_names(
        frame(spark, "name", names), Fraction(4, 5), small_bucket=20
    ).isEmpty()
    assert (
        sum(partition_sizes) == len(names) ** 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_grid_search_writes_only_frontier_per_iteration(spark, monkeypatch):
    grid_size = 7
    original_save = paths.save_and_test
    row_counts = []

    def record_row_counts(df, folder):
        saved_df, has_changes = original_save(df, folder=folder)
        row_counts.extend([saved_df.count()] if folder.name.startswith("pass") else [])
        return saved_df, has_changes

    monkeypatch.setattr(paths, "save_and_test", record_row_counts)
    links = [
        (f"{x},{y}", f"{x},{y + 1}")
        for x in range(grid_size)
        for y in range(grid_size - 1)
    ]
    links += [(src[::-1], dst[::-1]) for src, dst in links]
    distances_df = paths.nearest_source(
        frame(spark, "a, b", links), frame(spark, "node", [("0,0",)])
    )
    assert_rows_equal(
        distances_df,
        [
            (f"{x},{y}", x + y, "0,0")
            for x in range(grid_size)
            for y in range(grid_size)
        ],
    )
    assert 0 < max(row_counts) <= 2 * grid_size
