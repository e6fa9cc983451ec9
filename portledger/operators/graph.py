"""Connectivity algorithms for an undirected graph, given as distinct ``links`` with columns ``a`` < ``b``.

Only joins and aggregations are used: a high-degree node's links are aggregated on the map side, and no task collects
an adjacency list. Connected components, spanning trees and subtree sums take a number of iterations that is
logarithmic in the graph's size, regardless of its diameter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, min_by

from portledger.operators.passes import keeping_only_the_result, iterate_until_converged
from portledger.sources.scratch import save, save_and_test

# Star contraction: each node picks a neighbour by hash and merges into it unless it was picked itself (about half merge).
# If two nodes pick each other, the higher one may still merge; otherwise an isolated pair would never contract.
_STARS_SQL = """
WITH picks AS (
    SELECT node, min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS pick FROM {arcs} GROUP BY node),
roles AS (SELECT stack(2, node, pick, NULL, pick, NULL, node) AS (node, pick, picker) FROM picks)
SELECT node, CASE
    WHEN count(picker) = 0 THEN max(pick)
    WHEN count(picker) = 1 AND max(picker) = max(pick) AND node > max(pick) THEN max(pick)
    ELSE node END AS centre
FROM roles GROUP BY node"""

_LINKS_BETWEEN_STARS_SQL = """
SELECT least(one.centre, other.centre) AS a, greatest(one.centre, other.centre) AS b,
    min(if(one.centre < other.centre, struct(link.a, link.b), struct(link.b AS a, link.a AS b))) AS via
FROM {links} link JOIN {stars} one ON one.node = link.a JOIN {stars} other ON other.node = link.b
WHERE one.centre <> other.centre GROUP BY ALL"""

_SUM_PER_NODE_SQL = """
SELECT node, max(parent) AS parent, max(ancestor) AS ancestor, max(root) AS root,
    sum(children) AS children, sum(ring_ends) AS ring_ends, bit_xor(high) AS high, bit_xor(low) AS low
FROM parts GROUP BY node"""

_NODE_TOTALS_SQL = f"""
WITH ring_ends AS (
    SELECT a, b, explode(array(a, b)) AS node
    FROM {{links}} LEFT ANTI JOIN {{forest}} ON a = least(node, parent) AND b = greatest(node, parent)),
parts (node, parent, ancestor, root, children, ring_ends, high, low) AS (
    SELECT node, parent, parent, parent, 0, 0, 0, 0 FROM {{forest}}
    UNION ALL SELECT parent, NULL, NULL, NULL, 1, 0, 0, 0 FROM {{forest}}
    UNION ALL SELECT node, NULL, NULL, NULL, 0, 1, xxhash64(1, a, b), xxhash64(2, b, a) FROM ring_ends)
{_SUM_PER_NODE_SQL}"""

# Pointer doubling: each iteration doubles the distance to the ancestor and the depth covered by the totals.
# ``root`` equals ``ancestor`` until the ancestor pointer moves past the top of the tree and becomes null.
_DOUBLING_STEP_SQL = f"""
WITH parts AS (
    SELECT own.node, own.parent, above.ancestor, coalesce(above.root, own.root) AS root,
        own.children, own.ring_ends, own.high, own.low
    FROM {{state}} own LEFT JOIN {{state}} above ON above.node = own.root
    UNION ALL SELECT ancestor, NULL, NULL, NULL, children, ring_ends, high, low
    FROM {{state}} WHERE ancestor IS NOT NULL)
{_SUM_PER_NODE_SQL}"""

_POINTER_JUMP_SQL = """
SELECT own.node, onward.nearest, onward.climbing FROM {state} own JOIN {state} onward ON onward.node = own.nearest"""


def to_undirected_links(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Convert node pairs to undirected links, dropping duplicates, nulls and self-loops."""
    endpoints = [
        least(src_column, dst_column).alias("a"),
        greatest(src_column, dst_column).alias("b"),
    ]
    return (
        pairs.filter(col(src_column) != col(dst_column)).select(*endpoints).distinct()
    )


def to_directed_links(links: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each link in both directions, as ``node``, ``neighbour`` and any ``extra_columns``."""
    return links.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *extra_columns)


class _ContractionLevel(NamedTuple):
    """One round of star contraction: each ``node`` with its star's ``centre``, and the remaining links between centres.

    Each remaining link stores a representative link from the previous level in ``via``.
    """

    stars: DataFrame
    links: DataFrame


def _contract_stars(links: DataFrame) -> list[_ContractionLevel]:
    """Contract stars until each component is a single node.

    Levels shrink geometrically, so the total cost is a small multiple of the first level's.
    """
    sql = links.sparkSession.sql
    levels = []
    has_links = True
    while has_links:
        stars = save(
            sql(_STARS_SQL, arcs=to_directed_links(links), seed=f"level {len(levels)}")
        )
        links, has_links = save_and_test(
            sql(_LINKS_BETWEEN_STARS_SQL, links=links, stars=stars)
        )
        levels.append(_ContractionLevel(stars, links))
    return levels


@keeping_only_the_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, which is identified by an arbitrary member node."""
    *finer_levels, coarsest = _contract_stars(links)
    labels = coarsest.stars
    for level in reversed(finer_levels):
        joined = level.stars.join(labels.toDF("centre", "component"), "centre", "left")
        labels = joined.selectExpr("node", "coalesce(component, centre)")
    return labels.toDF("node", "component")


@keeping_only_the_result
def spanning_forest(links: DataFrame) -> DataFrame:
    """Return a rooted spanning tree for each component, as each non-root ``node`` with its ``parent``.

    The contraction is reversed level by level. Each star is rooted at its centre, unless the link to the star's
    parent starts at another of its nodes, in which case that node becomes the centre's parent.
    """
    forest = to_directed_links(links).limit(0).toDF("node", "parent")
    for level in reversed(_contract_stars(links)):
        link_mapping = level.links.selectExpr(
            "stack(2, a, b, via.a, via.b, b, a, via.b, via.a) AS (node, parent, exit, entry)"
        )
        parent_links = forest.join(link_mapping, ["node", "parent"]).selectExpr(
            "exit AS node", "entry"
        )
        expanded = level.stars.join(parent_links, "node", "left").selectExpr(
            "stack(2, node, coalesce(entry, centre), centre, if(entry IS NULL, NULL, node)) AS (node, parent)"
        )
        forest = expanded.filter("node <> parent")
    return forest


def _compute_subtree_totals(links: DataFrame) -> DataFrame:
    """Return each ``node`` of a spanning forest with its ``parent``, its ``root``, and its subtree and tree totals.

    Every non-tree link closes a cycle. ``ring_ends`` counts the endpoints of these links, and ``size`` counts nodes.
    Each non-tree link also adds a 128-bit hash to both endpoints. The hashes cancel under XOR when both are in the
    subtree, so ``sealed`` means that no non-tree link leaves the subtree, barring a hash collision.
    """
    node_totals = links.sparkSession.sql(
        _NODE_TOTALS_SQL, links=links, forest=spanning_forest(links)
    )
    subtrees = iterate_until_converged(
        _DOUBLING_STEP_SQL, node_totals, unfinished="ancestor IS NOT NULL"
    ).selectExpr(
        "node",
        "parent",
        "coalesce(root, node) AS root",
        "children + 1 AS size",
        "ring_ends",
        "high = 0 AND low = 0 AS sealed",
    )
    trees = subtrees.filter("parent IS NULL").selectExpr(
        "root", "size AS tree_size", "ring_ends AS tree_ring_ends"
    )
    return subtrees.join(trees, "root")


@keeping_only_the_result
def bridges(links: DataFrame) -> DataFrame:
    """Return the links that are not part of any cycle, with the number of nodes on the ``smaller_side`` of each."""
    bridge_subtrees = _compute_subtree_totals(links).filter(
        "sealed AND parent IS NOT NULL"
    )
    return bridge_subtrees.selectExpr(
        "least(node, parent) AS a",
        "greatest(node, parent) AS b",
        "least(size, tree_size - size) AS smaller_side",
    )


@keeping_only_the_result
def nearest_in_two_core(links: DataFrame) -> DataFrame:
    """Return each ``node`` in a component that has a cycle, with its ``nearest`` 2-core node, which may be itself.

    The 2-core is the nodes on or between cycles: the part of a spanning tree connecting the non-tree links' endpoints.
    """
    nodes = _compute_subtree_totals(links).filter("tree_ring_ends > 0")
    # The common ancestors of all endpoints form a path from the root, and only the lowest one is in the 2-core.
    core_roots = (
        nodes.filter("ring_ends = tree_ring_ends")
        .groupBy("root")
        .agg(min_by("node", "size").alias("top"))
    )
    initial_state = nodes.join(save(core_roots), "root").selectExpr(
        "node",
        "CASE ring_ends WHEN tree_ring_ends THEN top WHEN 0 THEN parent ELSE node END AS nearest",
        "ring_ends = 0 AS climbing",
    )
    return iterate_until_converged(
        _POINTER_JUMP_SQL, initial_state, unfinished="climbing"
    ).drop("climbing")
