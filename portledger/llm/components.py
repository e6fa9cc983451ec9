"""Connected components: each task reduces its edges to a forest with union-find, then Spark merges the forests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from portledger.operators.graph import connected_components, to_undirected_links
from portledger.sources.scratch import save


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while len(src):
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while len(src) and ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_column: str
) -> DataFrame:
    """Set ``value_column`` to its minimum over each ``node``'s connected component, given ``edges`` (``a``, ``b``)."""
    components = connected_components(save(to_undirected_links(edges, "a", "b")))
    component_minimums = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min(value_column).alias("smallest"))
    )
    joined = nodes.join(
        components.join(component_minimums, "component"), "node", "left"
    )
    return joined.withColumn(value_column, coalesce("smallest", value_column)).select(
        *nodes.columns
    )
