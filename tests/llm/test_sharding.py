from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from portledger.llm import offsets, queries
from portledger.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    with_extra_shard,
    write_shards,
)
from tests.support import assert_rows_equal, get_physical_plan

LAYOUT = build_uniform_layout(2, 2, 4)
NUM_KEYS = 40_000


def moves(spark, old_layout, new_layout) -> Counter:
    return Counter(
        map(
            tuple,
            spark.range(NUM_KEYS)
            .select(*[shard_for_key(col("id"), x) for x in (old_layout, new_layout)])
            .collect(),
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [shard._replace(weight=shard.number % 5) for shard in LAYOUT]
    counts = dict(
        spark.range(NUM_KEYS)
        .select(shard_for_key(col("id"), layout).alias("s"))
        .groupBy("s")
        .count()
        .collect()
    )
    for shard in layout:
        expected = NUM_KEYS * shard.weight / sum(other.weight for other in layout)
        assert abs(counts.get(shard.number, 0) - expected) <= 4 * expected**0.5


def test_adding_a_shard_moves_only_its_share_of_keys(spark):
    moved = {
        pair: count
        for pair, count in moves(spark, LAYOUT, with_extra_shard(LAYOUT)).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved} == {16}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_rows_move_only_into_subtrees_that_gain_weight(spark):
    moved = [
        (old, new)
        for old, new in moves(
            spark, LAYOUT, [LAYOUT[0]._replace(weight=3), *LAYOUT[1:]]
        )
        if old != new
    ]
    assert moved
    for old, new in moved:
        divergence_depth = next(
            depth for depth in range(1, 4) if LAYOUT[old][:depth] != LAYOUT[new][:depth]
        )
        assert LAYOUT[new][:divergence_depth] == LAYOUT[0][:divergence_depth]


@pytest.mark.parametrize(
    "layout",
    [[], [Shard("r", "k", 0, 0)], [Shard("r", "k", 0, -1)], [Shard("r", "k", 0)] * 2],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), layout)


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, odd_corpus, odd_rows, configure
):
    sharded_df = queries.document_shards(spark, odd_corpus)
    rows = sharded_df.collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in odd_rows]
    assert_rows_equal(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 1, crc32(text), "key") for doc_id, text in texts],
    )
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 16)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert sharded_df.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows_equal(queries.document_shards(spark, odd_corpus), rows)


def test_slot_assignment_spreads_duplicate_rows_across_tasks(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(offsets, "RUN_BITS", 8)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(NUM_KEYS, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    sharded_rows = (
        assign_shards(skewed_df, LAYOUT)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    sizes = Counter(row.shard for row in sharded_rows)
    assert {(row.shard, row.slot) for row in sharded_rows} == {
        (shard, n) for shard in sizes for n in range(sizes[shard])
    }
    duplicates_per_task = Counter(
        row.task for row in sharded_rows if row.doc_id is None
    )
    assert (
        len(sharded_rows) == NUM_KEYS
        and max(duplicates_per_task.values()) < duplicates_per_task.total() / 4
    )


def test_written_shards_contain_full_rows_in_slot_order(odd_docs, odd_rows, tmp_path):
    sharded_df = assign_shards(odd_docs, build_uniform_layout(1, 1, 2))
    assert sharded_df.columns == odd_docs.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard_id}")
        for shard_id in range(2)
    ]
    assert [shard["slot"].to_pylist() for shard in shards] == [
        list(range(len(shard))) for shard in shards
    ]
    assert [value for shard in shards for value in shard["size"].to_pylist()] == [
        "size"
    ] * len(odd_rows)
