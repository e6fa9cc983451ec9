from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from portledger.llm import offsets, queries
from portledger.llm.mixing import (
    compute_block_quotas,
    mix_sources,
    sample_mixed_documents,
    weights_by_name,
    compute_source_targets,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, sample_dir


def expected_capped_allocation(sizes: dict, weights: dict, total: float) -> dict:
    """Allocate ``total`` by weight, iteratively capping sources at three times their size and redistributing the excess."""
    capped = {}
    while uncapped := {
        name: weight for name, weight in weights.items() if name not in capped
    }:
        remaining = total - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 4.0])
def test_targets_match_iterative_capped_allocation(spark, share):
    sizes = dict(zip("abcdefg", [1000, 10, 0, 35, 35, 400, 90]))
    weights = dict(zip("abcdefg", [1, 5, 2, 2, 2, 0.5, 3]))
    sources_df = frame(
        spark, "source, source_size bigint", [*sizes.items(), ("unwanted", 30)]
    )
    targets_df = compute_source_targets(
        sources_df, weights_by_name(weights), share
    ).select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(
        expected_capped_allocation(sizes, weights, share * 1600) | {"unwanted": 0}
    )


@pytest.mark.parametrize(
    "targets", [[500, 500, 500, 3], [9000, 700, 41, 40, 5, 0], [7], [1, 1, 1, 1, 1, 30]]
)
def test_quotas_match_sequential_block_allocation(spark, targets):
    allocated = [0] * len(targets)
    total_blocks = -(-sum(targets) // 10)
    expected = []
    for shard in range(4):
        first_blocks = list(allocated)
        while sum(allocated) < total_blocks * (shard + 1) // 4:
            allocated[
                max(
                    range(len(allocated)),
                    key=lambda source: targets[source] / (2 * allocated[source] + 1),
                )
            ] += 1
        expected += [
            (str(source), shard, first, allocated[source] - first)
            for source, first in enumerate(first_blocks)
        ]
    rows = [
        (str(source), target, 3 * target, float(target))
        for source, target in enumerate(targets)
    ]
    quotas_df = compute_block_quotas(
        frame(spark, "source, source_size bigint, cap bigint, target double", rows),
        10,
        4,
    )
    assert_rows_equal(
        quotas_df.select("source", "shard", "first_block", "blocks"), expected
    )


def test_sources_meet_targets_within_block_rounding_error(
    spark, odd_corpus, odd_rows, configure
):
    for data_dir in (sample_dir("sf0.001"), odd_corpus):
        mixed_df = queries.source_mix(spark, data_dir)
        rows, sizes, sampled_sizes = mixed_df.collect(), Counter(), Counter()
        for row in rows:
            sizes[row.source] += row.size
            sampled_sizes[row.source] += row.taken
        weights = dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
        )
        targets = expected_capped_allocation(sizes, weights, sizes.total())
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[row.source],
                pytest.approx(targets[row.source]),
            )
            assert 0 <= row.taken <= 3 * row.size
            # Allow half a block for this source, plus its share of the error from rounding all sources and the total.
            tolerance_blocks = 0.5 + row.target / sizes.total() * (len(sizes) / 2 + 1)
            assert abs(sampled_sizes[row.source] - row.target) <= 64 * tolerance_blocks
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in odd_rows
    ]
    assert_rows_equal([row[:2] for row in rows], word_counts)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows_equal(queries.source_mix(spark, odd_corpus), rows)


@pytest.fixture
def sized(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "ab"[doc_id % 4 == 0], rng.randint(1, 60), "own")
        for doc_id in range(200)
    ]
    rows += [(200, "a", None, "own"), (201, "b", -5, "own")]
    return frame(spark, "doc_id bigint, source, tokens int, mix", rows)


def test_spans_fill_shards_evenly_without_repeating_tokens_within_an_epoch(sized):
    def sample_tokens(seed: int) -> list[tuple]:
        mixed_rows = mix_sources(
            sized, col("tokens"), lit(1), block_tokens=8, shards=5, seed=seed
        ).collect()
        spans = [(row.doc_id, *span) for row in mixed_rows for span in row.mix.spans]
        return [
            (doc_id, epoch, n, shard)
            for doc_id, epoch, shard, start, stop in spans
            for n in range(start, stop)
        ]

    sampled = sample_tokens(seed=0)
    shard_sizes = Counter(token[3] for token in sampled).values()
    assert len({token[:3] for token in sampled}) == len(sampled)
    assert len(shard_sizes) == 5 and max(shard_sizes) - min(shard_sizes) in (0, 8)
    assert {token[0] for token in sample_tokens(seed=1)} != {
        token[0] for token in sampled
    }


def test_duplicate_rows_spread_across_tasks_without_changing_the_mix(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(6000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "doc_id % 2 AS source"
    )
    single_run_rows = mix_sources(skewed_df, col("doc_id") % 7 + 5, lit(1)).collect()
    monkeypatch.setattr(offsets, "RUN_BITS", 5)
    multi_run_rows = (
        mix_sources(skewed_df, col("doc_id") % 7 + 5, lit(1))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:-1] for row in multi_run_rows) == sorted(single_run_rows)
    duplicates_per_task = Counter(row.task for row in multi_run_rows if row.doc_id == 0)
    assert max(duplicates_per_task.values()) < duplicates_per_task.total() / 4


def test_sampling_repeats_or_drops_whole_documents_without_modifying_them(sized):
    input_rows = sized.collect()
    sampled_rows = sample_mixed_documents(
        sized, col("tokens"), lit(1), block_tokens=1
    ).collect()
    assert set(sampled_rows) < set(input_rows) and len(set(sampled_rows)) < len(
        sampled_rows
    )
    target_tokens = sum(row.tokens for row in input_rows[:200]) / 2
    for source in "ab":
        assert sum(
            row.tokens for row in sampled_rows if row.source == source
        ) == pytest.approx(target_tokens, abs=31)
