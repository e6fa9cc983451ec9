"""Queries for the report's faults: distribution, customer impact and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import faults
from portledger.plans.faults import explain_faults
from portledger.plans.feeds import CIRCUITS, DEVICES
from portledger.queries.common import load_daily_batches, load_single_batch
from portledger.sources.parquet import read_tables
from portledger.tables import CIRCUIT_MASTER, CUSTOMER_MASTER, DEVICE_MASTER, GEOGRAPHY


def classify_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all seven fault rules to every circuit, even on unknown devices, keeping codes a later rule overrides."""
    return explain_faults(*read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER))


def fault_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report row counts and fault rates by zone, territory and region, with a grand total."""
    return faults.fault_rollup(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER, GEOGRAPHY)
    )


def worst_devices_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices per region by faulty circuit count."""
    return faults.get_top_faulty_devices(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER, GEOGRAPHY)
    )


def customer_fault_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's services with at least one faulty circuit record, and those with only faulty records."""
    return faults.compute_customer_exposure(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER, CUSTOMER_MASTER)
    )


def report_fault_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuits that enter or leave the report, or change fault code, when the circuit and device feeds load."""
    return faults.detect_fault_changes(
        load_single_batch(spark, data_dir, CIRCUITS, DEVICES)
    )


def fault_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each circuit that is faulty after the last delivery, count the consecutive daily reports that flagged it."""
    return faults.fault_age(load_daily_batches(spark, data_dir, CIRCUITS, DEVICES))


def fault_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 50 circuits per fault code for manual review."""
    return faults.sample_circuits_per_fault(
        *read_tables(spark, data_dir, CIRCUIT_MASTER, DEVICE_MASTER)
    )
