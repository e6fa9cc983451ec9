"""Reconciliation queries across the master tables: billing, cabling, geography, resilience and capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import capacity, reconciliation, resilience
from portledger.sources.parquet import read_table, read_tables
from portledger.tables import (
    CIRCUIT_MASTER,
    CORE_MASTER,
    CUSTOMER_MASTER,
    DEVICE_MASTER,
    GEOGRAPHY,
)


def reconcile_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each service's circuits with its billing profiles and contracted service level."""
    return reconciliation.reconcile_services(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, CUSTOMER_MASTER)
    )


def reconcile_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each device port's circuits with its cable cores."""
    return reconciliation.reconcile_ports(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, CORE_MASTER)
    )


def near_miss_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuits that miss the report's cabling join due to key formatting, such as 07 vs. 7 or extra whitespace."""
    return reconciliation.near_miss_ports(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, CORE_MASTER)
    )


def reconcile_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exchanges missing or duplicated in the geography table, and count the unmatched or extra report rows."""
    return reconciliation.reconcile_geography(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER, GEOGRAPHY)
    )


def redundancy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each service's working and standby circuits use separate devices and cables."""
    return resilience.check_redundancy(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, CORE_MASTER)
    )


def cable_cut_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the circuits, services and customers that would be affected if each cable were cut."""
    return resilience.compute_cable_cut_impact(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, CORE_MASTER, CUSTOMER_MASTER)
    )


def cable_core_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the used, spare and double-booked cores of each cable."""
    return capacity.compute_core_usage(read_table(spark, data_dir, CORE_MASTER))


def device_bandwidth_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bandwidth sold on each device, parsed from the circuits' free-text bandwidth column."""
    return capacity.compute_bandwidth_load(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER)
    )
