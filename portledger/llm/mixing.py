"""Mixing sources to target weights by Sainte-Laguë apportionment. Built-in functions only.

The mix consists of blocks of equally many tokens. Each block goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``, and consecutive runs of blocks form the shards. That gives every source a whole
number of blocks per shard, and any number of leading shards is as close to the targets as whole blocks allow.

A source fills its quotas with blocks that the seed selects: its documents are laid end to end in a seeded random
order, once per epoch, and blocks are cut off the front. No token comes twice before all have come once.

Only the quotas are worked out in one place, from a few rows per source and shard. A source's documents never are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    row_number,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from portledger.llm.offsets import (
    compute_range_offsets,
    materialize_sorted_runs,
    with_offsets,
)
from portledger.sources.scratch import save

# Sources reach their caps in the order of cap per weight. Supposing that all before one are capped gives a number of
# tokens per weight for the rest, and the right supposition gives the highest.
_TARGETS_SQL = """
WITH capped AS (SELECT *, if(weight > 0, source_size * {max_epochs}, 0) AS cap FROM {sources}),
levels AS (
    SELECT *, try_divide(
        sum(source_size) OVER () * double({share}) + cap - sum(cap) OVER up_to_here, sum(weight) OVER from_here
    ) AS level
    FROM capped
    WINDOW up_to_here AS (ORDER BY try_divide(cap, weight), source ROWS UNBOUNDED PRECEDING),
        from_here AS (ORDER BY try_divide(cap, weight) DESC, source DESC ROWS UNBOUNDED PRECEDING))
SELECT source, source_size, cap, least(double(cap), weight * max(level) OVER ()) AS target FROM levels"""

# Rounding is off by less than one block per source. So a source is sure of its rounded share of that many blocks
# fewer, cannot exceed its share of that many more, and only the quotients in between need ranking.
_QUOTAS_SQL = """
WITH shares AS (
    SELECT *, coalesce(try_divide(target, sum(target) OVER ()), 0) AS share, count(*) OVER () AS margin,
        ceil(sum(target) OVER () / {block_tokens} - 1e-6) AS all_blocks
    FROM {targets}),
rounds AS (
    SELECT *, all_blocks * (shard + 1) DIV {shards} AS due, greatest(ceil(share * (due - margin) - 0.5), 0) AS sure
    FROM shares LATERAL VIEW explode(sequence(0, {shards} - 1)) AS shard),
claims AS (
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY target / (2 * held + 1) DESC, source NULLS LAST) AS place
    FROM (SELECT *, due - sum(sure) OVER (PARTITION BY shard) AS contested FROM rounds)
    LATERAL VIEW explode(sequence(sure, ceil(share * (due + margin)))) AS held),
so_far AS (
    SELECT source, source_size, cap, target, shard, max(sure) + count_if(place <= contested) AS held
    FROM claims GROUP BY ALL)
SELECT source, source_size, cap, target, shard, first_block, held - first_block AS blocks
FROM (SELECT *, lag(held, 1, 0) OVER (PARTITION BY source ORDER BY shard) AS first_block FROM so_far)"""

_TOKEN_RANGES_SQL = """
SELECT source, source_size, target, sort_array(collect_list(struct(
    shard, first_block * {block_tokens} AS start, least((first_block + blocks) * {block_tokens}, cap) AS stop
)) FILTER (WHERE blocks > 0)) AS stretches
FROM {quotas} GROUP BY ALL"""


def weights_by_name(weights: Mapping[str, float], otherwise: float = 0.0) -> Column:
    """Weights by the name of the source."""
    by_name = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(by_name, col("source")), lit(otherwise))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Weights dealt out in turn to the sources, in the order of their names and with null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[place % len(weights)]


def compute_source_targets(
    sources: DataFrame, weight: Column, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add to each ``source`` and ``source_size`` its ``cap`` and ``target``: its part of ``share`` times all tokens.

    Parts go by ``weight`` but stop at ``max_epochs`` times the source's size, and the excess is shared again. A weight
    that is null or not positive gets nothing.
    """
    positive = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    weighted = sources.select("source", "source_size", positive.alias("weight"))
    return sources.sparkSession.sql(
        _TARGETS_SQL, sources=weighted, share=share, max_epochs=max_epochs
    )


def compute_block_quotas(
    targets: DataFrame, block_tokens: int, shards: int
) -> DataFrame:
    """For each row of ``source_targets`` and each ``shard``: its number of ``blocks``, from ``first_block`` on.

    Of equal quotients, the source that is first by name wins.
    """
    return targets.sparkSession.sql(
        _QUOTAS_SQL, targets=targets, block_tokens=block_tokens, shards=shards
    )


def _document_spans(max_epochs: int) -> Column:
    """Where the stretches that a source gives to the shards overlap the document at ``offset``, in any epoch."""

    def in_epoch(epoch: Column) -> Column:
        first_token = epoch * col("source_size") + col("offset")

        def overlap(stretch: Column) -> Column:
            start = greatest(stretch["start"] - first_token, lit(0)).alias("start")
            stop = least(stretch["stop"] - first_token, col("size")).alias("stop")
            return struct(
                epoch.alias("epoch"), stretch["shard"].alias("shard"), start, stop
            )

        return F.filter(
            transform("stretches", overlap), lambda span: span["start"] < span["stop"]
        )

    return flatten(transform(lit(list(range(max_epochs))), in_epoch))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weight: Column,
    source_column: str = "source",
    tell_apart_by: Sequence[str] = ("doc_id",),
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 64,
    shards: int = 16,
    seed: int = 0,
    result: str = "mix",
) -> DataFrame:
    """Add the struct ``result``: the document's ``size`` and ``spans``, its source's ``source_size`` and ``target``.

    A span (``epoch``, ``shard``, ``start``, ``stop``) is a run of the document's tokens that the mix takes. ``weight``
    is an expression over ``source`` and ``source_size``; see ``source_targets``.

    Null is a source like any other. A null or negative size is 0, and such a document has no span. Repeated rows each
    count; rows that are equal in size and ``tell_apart_by`` take their places in any order, and spread over tasks.
    ``docs`` is read, stored and shuffled once, and an empty table gives an empty result.
    """
    if min(max_epochs, block_tokens, shards) < 1 or share < 0:
        raise ValueError(
            "max_epochs, block_tokens and shards must be at least 1, and share must not be negative"
        )
    size = greatest(size.cast("long"), lit(0))
    rows = materialize_sorted_runs(
        docs, col(source_column), xxhash64(lit(f"mix {seed}"), *tell_apart_by), size
    )

    starts = save(compute_range_offsets(rows))
    sources = starts.groupBy(col("range.group").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    quotas = compute_block_quotas(
        compute_source_targets(sources, weight, share, max_epochs), block_tokens, shards
    )
    stretches = docs.sparkSession.sql(
        _TOKEN_RANGES_SQL, quotas=quotas, block_tokens=block_tokens
    )
    placed = with_offsets(
        rows, starts.join(stretches, col("range.group").eqNullSafe(col("source")))
    )

    mix = struct(
        "size", "source_size", "target", _document_spans(max_epochs).alias("spans")
    )
    return placed.select(col("row").withField(result, mix).alias("row")).select("row.*")


def sampled_token_count(spans: str = "mix.spans") -> Column:
    """How many tokens the mix takes of a document, repeats counted."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def sample_mixed_documents(
    docs: DataFrame, size: Column, weight: Column, **options
) -> DataFrame:
    """The mix as whole, unchanged rows: each document once for every epoch in which its middle token is taken.

    Only the document in which a source's last block ends is taken in part, so a source is off by at most half of it.
    The ``options`` are those of ``mix_sources``.
    """
    mix = f"mix_{uuid4().hex}"
    middle = shiftright(f"{mix}.size", 1)
    with_middle = F.filter(
        f"{mix}.spans", lambda span: (span["start"] <= middle) & (middle < span["stop"])
    )
    return (
        mix_sources(docs, size, weight, result=mix, **options)
        .withColumn(mix, explode(with_middle))
        .drop(mix)
    )
