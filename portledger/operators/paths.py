"""Multi-source shortest paths in an undirected graph, using the same representation as ``graph``.

Distances propagate outwards one step per iteration, and each iteration writes only the nodes whose distance improves.

To limit the number of iterations, each chain of degree-2 nodes is compressed into a single step. If paths still cross
many junctions, the graph is pruned: dead ends are removed and parallel chains merged, which turns those junctions into
chains as well. Distances for the pruned nodes are filled in at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from portledger.operators.graph import to_directed_links
from portledger.operators.passes import keeping_only_the_result
from portledger.sources.files import OutputFolder
from portledger.sources.scratch import save, save_and_test, create_scratch_folder

# Number of iterations before the graph is first pruned. The interval doubles after each pruning round.
PASSES_BEFORE_THINNING = 8

_DOUBLED_SPANS = """
SELECT * FROM {state} WHERE onward IS NULL
UNION ALL SELECT own.node, own.neighbour, rest.reached, rest.onward, own.hops + rest.hops
FROM {state} own JOIN {state} rest ON rest.node = own.reached AND rest.neighbour = own.onward"""

_NEXT_FRONTIER = """
WITH offers AS (
    SELECT span.node, min(struct(best.hops + span.hops AS hops, best.source AS source)) AS best
    FROM {spans} span JOIN {frontier} reached ON reached.node = span.reached GROUP BY span.node)
SELECT * FROM offers LEFT ANTI JOIN {known} known ON known.node = offers.node AND known.best <= offers.best"""

_THINNED_LINKS = """
WITH junctions AS (SELECT node FROM {spans} GROUP BY node HAVING count(*) > 2 UNION ALL SELECT node FROM {sources})
SELECT node AS a, reached AS b, min(hops) AS hops FROM {spans}
WHERE node < reached AND node IN (SELECT node FROM junctions) AND reached IN (SELECT node FROM junctions)
GROUP BY ALL"""


def _compress_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Follow each link of each ``node`` to the next junction, dead end or source, returned as ``reached``."""
    degrees_df = (
        to_directed_links(links)
        .groupBy("node")
        .agg(count("*"), F.min("neighbour"), F.max("neighbour"))
    )
    chain_nodes_df = (
        degrees_df.join(sources, "node", "left_anti")
        .toDF("neighbour", "degree", "one", "other")
        .filter("degree = 2")
    )
    first_hops_df = to_directed_links(links, "hops").join(
        save(chain_nodes_df), "neighbour", "left"
    )
    next_node_expr = "if(one = node, other, one) AS onward"
    state_df = save(
        first_hops_df.selectExpr(
            "node", "neighbour", "neighbour AS reached", next_node_expr, "hops"
        )
    )
    # Spans on an isolated cycle never finish and reach no source. Only those remain once an iteration finishes none.
    previous_count = None
    while (unfinished_count := state_df.filter("onward IS NOT NULL").count()) not in (
        0,
        previous_count,
    ):
        state_df = save(links.sparkSession.sql(_DOUBLED_SPANS, state=state_df))
        previous_count = unfinished_count
    return state_df.filter("onward IS NULL")


def _propagate_shortest_paths(
    start: DataFrame, spans: DataFrame, passes: int
) -> tuple[DataFrame, bool]:
    """Run up to ``passes`` iterations from ``start``. Return ``best`` per ``node`` and whether it may still improve."""
    spark = start.sparkSession
    frontiers_path = create_scratch_folder(spark, "frontiers").path

    def read_all_frontiers() -> DataFrame:
        return (
            spark.read.schema(start.schema)
            .option("recursiveFileLookup", True)
            .parquet(frontiers_path)
        )

    frontier_df, has_updates = save_and_test(
        start, folder=OutputFolder(spark, frontiers_path, "start")
    )
    while has_updates and passes:
        improved_df = spark.sql(
            _NEXT_FRONTIER,
            spans=spans,
            frontier=frontier_df,
            known=read_all_frontiers(),
        )
        frontier_df, has_updates = save_and_test(
            improved_df, folder=OutputFolder(spark, frontiers_path, "pass")
        )
        passes -= 1
    return (
        read_all_frontiers().groupBy("node").agg(F.min("best").alias("best")),
        has_updates,
    )


@keeping_only_the_result
def nearest_source(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``hops`` for each reachable ``node``. Ties go to the lowest source."""
    sql = links.sparkSession.sql
    sources = sources.toDF("node")
    links = links.selectExpr("a", "b", "1L AS hops")
    distances_df = sources.selectExpr(
        "node", "struct(0L AS hops, node AS source) AS best"
    )
    spans_before_pruning: list[DataFrame] = []
    while True:
        spans = _compress_paths(links, sources)
        distances_df, has_updates = _propagate_shortest_paths(
            distances_df, spans, PASSES_BEFORE_THINNING * 2 ** len(spans_before_pruning)
        )
        if not has_updates:
            break
        spans_before_pruning.append(spans)
        links = save(sql(_THINNED_LINKS, spans=spans, sources=sources))
    for spans in reversed(spans_before_pruning):
        distances_df, _ = _propagate_shortest_paths(distances_df, spans, passes=1)
    return distances_df.select("node", "best.*")
