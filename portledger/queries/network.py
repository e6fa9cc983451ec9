"""Graph queries over devices connected by cables and services connected by shared billing accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import customers
from portledger.analyses.network import Network
from portledger.sources.parquet import read_tables
from portledger.tables import CORE_MASTER, CUSTOMER_FEED, CUSTOMER_MASTER, DEVICE_MASTER


def _build_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.of(*read_tables(spark, data_dir, DEVICE_MASTER, CORE_MASTER))


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each device with its connected component (island) in the cable network."""
    return _build_network(spark, data_dir).islands()


def hops_to_head_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's nearest head node by hop count in the cable network."""
    return _build_network(spark, data_dir).hops_to_head_node()


def ring_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device as lying on or between cable rings, or on an unprotected spur."""
    return _build_network(spark, data_dir).ring_membership()


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges (links whose failure alone splits the network) and count the devices each would disconnect."""
    return _build_network(spark, data_dir).critical_links()


def billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each service to a customer group, linking services transitively through shared billing accounts."""
    return customers.assign_billing_groups(
        *read_tables(spark, data_dir, CUSTOMER_MASTER, CUSTOMER_FEED)
    )
