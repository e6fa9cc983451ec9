"""Network topology as a graph, with known devices as nodes and the cable cores between them as links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, lower, zeroifnull

from portledger.operators import graph
from portledger.operators.joins import join_required
from portledger.operators.paths import nearest_source
from portledger.sources.scratch import save

HEAD_NODE_PREFIX = "npe"


@dataclass(frozen=True)
class Network:
    """A graph of lowercased ``device`` names and their materialized links. Build it once and reuse it for queries."""

    devices: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, devices: DataFrame, cores: DataFrame) -> Network:
        nodes = devices.select(lower("epe_name").alias("device")).dropna()
        endpoints = cores.select(
            lower("ne_id").alias("near"), lower("ne_id2").alias("far")
        )
        links = (
            graph.to_undirected_links(endpoints, "near", "far")
            .join(nodes.toDF("a"), "a")
            .join(nodes.toDF("b"), "b")
        )
        return cls(nodes, save(links.select("a", "b")))

    def islands(self) -> DataFrame:
        """Return each device's connected component (``island``), labelled by its minimum device name, and its size."""
        members = self._for_each_device(graph.connected_components(self.links))
        members = members.withColumn("component", coalesce("component", "device"))
        components = members.groupBy("component").agg(
            F.min("device").alias("island"), count("*").alias("island_devices")
        )
        return join_required(members, components, ["component"]).drop("component")

    def hops_to_head_node(self) -> DataFrame:
        """Return each device's nearest head node and the hop count to it. Both are null if none is reachable."""
        head_nodes = self.devices.filter(col("device").startswith(HEAD_NODE_PREFIX))
        nearest = self._for_each_device(nearest_source(self.links, head_nodes))
        return nearest.select(
            "device", col("hops").cast("int"), col("source").alias("head_node")
        )

    def ring_membership(self) -> DataFrame:
        """Return whether each device is in the backbone (the 2-core, on or between rings) or where its spur attaches."""
        degrees = graph.to_directed_links(self.links).groupBy("node").count()
        return self._for_each_device(
            degrees.join(graph.nearest_in_two_core(self.links), "node", "left")
        ).select(
            "device",
            zeroifnull("count").alias("neighbours"),
            equal_null("device", "nearest").alias("in_backbone"),
            col("nearest").alias("attached_to"),
        )

    def critical_links(self) -> DataFrame:
        """Return the bridges (links whose removal splits a component), with the device count of the smaller side."""
        return graph.bridges(self.links).toDF("device_a", "device_b", "devices_cut_off")

    def _for_each_device(self, per_node: DataFrame) -> DataFrame:
        return self.devices.join(
            per_node.withColumnRenamed("node", "device"), "device", "left"
        )
