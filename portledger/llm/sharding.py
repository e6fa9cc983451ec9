"""Placing rows in weighted shards by a hash tree of regions, racks and shards. Built-in functions only.

At each level, every child draws ``ln(u) / weight`` from a hash ``u`` of the row's key and the child's own name, and
the highest draw wins. A child so wins in proportion to its weight, which is that of all shards below it. No draw
depends on a sibling, so rows move only into subtrees that have gained weight or out of those that have lost some.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from portledger.llm.offsets import (
    compute_range_offsets,
    materialize_sorted_runs,
    with_offsets,
)

_LEVELS = ("region", "rack", "number")


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Shards of equal weight, numbered from 0."""
    racks = [
        (f"region-{region}", f"rack-{rack}")
        for region in range(regions)
        for rack in range(racks_per_region)
    ]
    return [
        Shard(*racks[number // shards_per_rack], number)
        for number in range(len(racks) * shards_per_rack)
    ]


def with_extra_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The layout with one more shard in a region of its own, so that rows move only into that shard.

    A shard that joins a rack instead raises the weights above it, which draws rows to its neighbours too.
    """
    number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(f"region-of-shard-{number}", "rack-0", number, weight)]


def _build_subtrees(shards: list[Shard], depth: int = 0) -> list[dict] | int:
    """The nodes above the sorted ``shards`` at a depth, or below the last level the number of the one shard."""
    if depth == len(_LEVELS):
        return shards[0].number
    children = [
        (path, list(members))
        for path, members in groupby(shards, key=lambda shard: shard[: depth + 1])
    ]
    return [
        {
            "name": json.dumps(path),
            "weight": sum(shard.weight for shard in own),
            "below": _build_subtrees(own, depth + 1),
        }
        for path, own in children
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """The number of the shard that a key belongs to. Null is a key like any other, and weight 0 drains a shard."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def entrant(node: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(seed), key.cast("string"), node["name"]), 11
        )
        return struct(
            (ln((bits + 1) / 2.0**53) / node["weight"]).alias("draw"),
            node["below"].alias("below"),
        )

    schema = "int"
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    below = from_json(
        lit(
            json.dumps(
                _build_subtrees(sorted(shard for shard in layout if shard.weight))
            )
        ),
        schema,
    )
    for _ in _LEVELS:
        below = array_max(transform(below, entrant))["below"]
    return below


def assign_shards(
    rows: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    tell_apart_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there: its place in a seeded shuffle, gapless from 0.

    Rows of one key, null included, share a shard and get a slot each. The columns ``tell_apart_by`` order such rows,
    and those that are equal in these too take consecutive slots in any order. However many they are, they spread over
    tasks. ``rows`` is read, stored and shuffled once, and an empty table gives an empty result.
    """
    draw = xxhash64(lit(f"slot {seed}"), key, *tell_apart_by)
    placed = materialize_sorted_runs(
        rows, shard_for_key(col(key), layout, seed), draw, size=lit(1)
    )
    row = col("row").withField("shard", col("group")).withField("slot", col("offset"))
    return (
        with_offsets(placed, compute_range_offsets(placed))
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one new folder per shard, as many files that follow each other in slot order."""
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)
