"""Find near-duplicate embeddings by cosine similarity, using one HNSW graph per shard.

Exact duplicates are collapsed first. The distinct vectors of each label are hash-partitioned into shards of bounded
size, and each shard's graph is built once and persisted. Every vector then queries every shard of its label: each task
takes a pair of shards and searches in both directions. The task measures recall against brute force, widens the beam
until it meets the target, and verifies the candidates in double precision. It returns a count and at most one link per
vector rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from portledger.llm.batches import to_list_array, lists_to_matrix, prepare_workers
from portledger.llm.components import with_component_minimum
from portledger.llm.cosine_links import LinkCounter
from portledger.llm.small_world import (
    INITIAL_BEAM_WIDTH,
    MAX_LINKS,
    MAX_BEAM_WIDTH,
    HnswGraph,
    layer_sizes,
)
from portledger.session import shuffle_partitions
from portledger.sources.scratch import save, create_scratch_folder

SHARD_SIZE = 2**16
MIN_RECALL = 0.95
AUDIT_QUERIES = 128
# Each shuffle holds at most twice this many copies of the graphs, regardless of the number of shards per label.
STEPS_PER_ROUND = 2


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize in double precision, scaling by the largest component first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_graph(threshold: float, table: pa.Table) -> pa.Table:
    """Build a shard's graph and add each vector's ``position``, ``cell`` and ``neighbours`` (bottom layer first)."""
    table = table.sort_by("draw")
    graph = HnswGraph.build(
        _l2_normalize(lists_to_matrix(table["vector"])).astype(np.float32), threshold
    )
    node_indices = np.concatenate([np.arange(len(links)) for links in graph.layers])
    links = np.concatenate(graph.layers)[
        np.argsort(node_indices, kind="stable")
    ].ravel()
    graph_columns = [
        np.arange(len(table), dtype=np.int32),
        graph.cells,
        to_list_array(links, np.bincount(node_indices) * MAX_LINKS),
    ]
    return pa.table(
        [*table.columns, *graph_columns],
        names=[*table.column_names, "position", "cell", "neighbours"],
    )


def _load_graph(table: pa.Table, vectors: np.ndarray, threshold: float) -> HnswGraph:
    links = pc.list_flatten(table["neighbours"]).to_numpy().reshape(-1, MAX_LINKS)
    layer_counts = pc.list_value_length(table["neighbours"]).to_numpy() // MAX_LINKS
    node_offsets = np.cumsum(layer_counts) - layer_counts
    layers = [
        links[node_offsets[:size] + level]
        for level, size in enumerate(layer_sizes(len(table)))
    ]
    return HnswGraph(
        vectors.astype(np.float32), layers, table["cell"].to_numpy(), threshold
    )


def calibrate_beam_width(
    graph: HnswGraph, queries: np.ndarray, min_recall: float
) -> int:
    """Double the beam width until two query samples both reach ``min_recall`` against brute force.

    One sample is drawn from the real queries. Since few of those may have any match, the other is a synthetic worst
    case: indexed vectors rotated in a random direction until they barely meet the threshold.
    """
    rng = np.random.default_rng(0)
    real_queries, indexed_vectors = (
        vectors[rng.permutation(len(vectors))[:AUDIT_QUERIES]]
        for vectors in (queries, graph.vectors)
    )
    orthogonal = rng.standard_normal(indexed_vectors.shape, np.float32)
    orthogonal -= indexed_vectors * (orthogonal * indexed_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-6)
    angle = 0.99 * np.arccos(graph.threshold)
    synthetic_queries = (
        np.cos(angle) * indexed_vectors + np.sin(angle) * orthogonal
    ).astype(np.float32)
    beam_width = INITIAL_BEAM_WIDTH
    while beam_width <= MAX_BEAM_WIDTH and any(
        graph.recall(sample, beam_width) < min_recall
        for sample in (synthetic_queries, real_queries)
    ):
        beam_width *= 2
    return beam_width


def _find_candidate_cells(
    graphs: list[HnswGraph], min_recall: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cell id, unique across the one or two graphs, and the sorted candidate cell pairs."""
    offsets = [0, len(graphs[0].cells)]
    cells = np.concatenate(
        [
            graph.cells.astype(np.int64) + offset
            for graph, offset in zip(graphs, offsets)
        ]
    )
    pair_keys = []
    for query_shard, target_shard in enumerate(reversed(range(len(graphs)))):
        graph, queries = graphs[target_shard], graphs[query_shard].vectors
        entry_points = graph.cells if query_shard == target_shard else None
        for hits in graph.near(
            queries, calibrate_beam_width(graph, queries, min_recall), entry_points
        ):
            left = cells[hits[:, 0] + offsets[query_shard]]
            right = hits[:, 1] + offsets[target_shard]
            pair_keys.append(
                np.unique(
                    np.minimum(left, right) * len(cells) + np.maximum(left, right)
                )
            )
    left, right = np.divmod(np.unique(np.concatenate(pair_keys)), len(cells))
    return (
        cells,
        np.column_stack([left, right])[
            (left != right) | (np.bincount(cells)[left] > 1)
        ],
    )


def _search_shards(threshold: float, min_recall: float, table: pa.Table) -> pa.Table:
    """Search within one shard or between two, returning each linked ``node``'s link count and component ``root``."""
    table = table.sort_by([("shard", "ascending"), ("position", "ascending")])
    vectors = _l2_normalize(lists_to_matrix(table["vector"]))
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    shard_offsets = [*np.flatnonzero(table["position"].to_numpy() == 0), len(table)]
    graphs = [
        _load_graph(table[shard], vectors[shard], threshold)
        for shard in map(slice, shard_offsets, shard_offsets[1:])
    ]

    cells, cell_pairs = _find_candidate_cells(graphs, min_recall)
    counter = LinkCounter(vectors, copies, cells, threshold)
    counter.verify(cell_pairs)
    return pa.table(
        {"node": nodes, "linked": counter.linked, "root": nodes[counter.roots()]}
    ).filter(counter.linked > 0)


def _is_valid_embedding(label: Column, vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)


def _build_shard_graphs(
    nodes: DataFrame, threshold: float, shard_size: int
) -> DataFrame:
    """Build and persist the graphs. ``space`` identifies a (label, dimension) group; ``shards`` is its shard count."""
    space_key = struct(
        col("point.label"), F.size("point.vector").alias("length")
    ).alias("kind")
    vectors = nodes.select(
        space_key,
        "node",
        "copies",
        "point.vector",
        xxhash64("point.vector").alias("draw"),
    )
    spaces = vectors.groupBy("kind").agg(F.min("node"), ceil(count("*") / shard_size))
    sharded = vectors.join(spaces.toDF("kind", "space", "shards"), "kind").drop("kind")
    sharded = sharded.withColumn("shard", pmod("draw", "shards"))
    schema = ", ".join(
        [
            *map(" ".join, sharded.dtypes),
            "position int, cell int, neighbours array<int>",
        ]
    )
    # Shards are compute-heavy relative to their size, so Spark must not coalesce small partitions.
    shards = sharded.repartition(
        shuffle_partitions(nodes.sparkSession), "space", "shard"
    ).groupBy("space", "shard")
    return save(
        shards.applyInArrow(lambda table: _build_shard_graph(threshold, table), schema)
    )


def iter_shard_pair_rounds(graphs: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of every shard pair (``low``, ``high``) in rounds, limiting row replication per round.

    The shards of a space form a ring, and each round pairs every ``shard`` with those at the next few ring distances.
    """
    max_distance = (graphs.agg(F.max("shards")).first()[0] or 0) // 2
    for first_step in range(0, max_distance + 1, STEPS_PER_ROUND):
        signed_steps = lit(
            [
                sign * step
                for step in range(first_step, first_step + STEPS_PER_ROUND)
                for sign in (1, -1)
            ]
        )
        valid_steps = F.filter(
            signed_steps, lambda step: 2 * F.abs(step) <= col("shards")
        )
        paired_shards = array_distinct(
            transform(valid_steps, lambda step: pmod(col("shard") + step, "shards"))
        )
        shard_pairs = graphs.withColumn("other", explode(paired_shards))
        yield shard_pairs.withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )


def _search_all_shards(
    graphs: DataFrame, threshold: float, min_recall: float
) -> DataFrame:
    """Search all shard pairs, persisting each round so that losing an executor only reruns current-round tasks."""
    spark = graphs.sparkSession
    group_keys = ["space", "low", "high"]
    schema = "node long, linked long, root long"
    path = create_scratch_folder(spark).path
    for shard_pairs in iter_shard_pair_rounds(graphs):
        grouped = shard_pairs.repartition(
            shuffle_partitions(spark), *group_keys
        ).groupBy(*group_keys)
        matches = grouped.applyInArrow(
            lambda table: _search_shards(threshold, min_recall, table), schema
        )
        matches.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    min_recall: float = MIN_RECALL,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts links to other rows, and ``component_id`` is the smallest id in the row's connected component.
    Rows are linked if their cosine similarity is at least ``threshold`` and, when ``label_column`` is set, their labels
    match. There are no false positives, and recall checks keep false negatives rare. Vectors that are null, empty or
    zero, contain a null or non-finite value, or have a null label are never linked, nor are vectors of different
    dimensions. Duplicate rows link to each other. ``component_id`` is null only if all ids in the component are null.

    Each task holds two shards in memory, so choose ``shard_size`` based on the vector dimension.
    """
    if not 0 < threshold < 1 or shard_size < 1:
        raise ValueError(
            "threshold must lie between 0 and 1, and shard_size must be positive"
        )
    prepare_workers(embeddings.sparkSession)
    label = col(label_column) if label_column else lit(0)
    vector = col(vector_column)
    point = when(
        _is_valid_embedding(label, vector),
        struct(label.alias("label"), vector.alias("vector")),
    )
    points = embeddings.select(col(id_column).alias("vec_id"), point.alias("point"))
    distinct_points = (
        points.filter(isnotnull("point"))
        .groupBy("point")
        .agg(count("*"), F.min("vec_id"))
    )
    nodes = save(
        distinct_points.toDF("point", "copies", "first").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    matches = _search_all_shards(
        _build_shard_graphs(nodes, threshold, shard_size), threshold, min_recall
    )
    components = with_component_minimum(
        nodes, matches.selectExpr("node AS a", "root AS b"), "first"
    )
    components = components.join(
        matches.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    return points.join(components, "point", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )
