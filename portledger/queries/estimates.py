"""Queries for approximate aggregates, model predictions and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portledger.analyses import estimates, outliers, predictions
from portledger.plans.feeds import FEEDS
from portledger.queries.common import create_warehouse, read_feeds
from portledger.sources.parquet import read_table, read_tables
from portledger.tables import (
    CIRCUIT_FEED,
    CIRCUIT_MASTER,
    CORE_FEED,
    CORE_MASTER,
    CUSTOMER_FEED,
    DEVICE_MASTER,
)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts per delivery and over the trailing week, from one stored sketch per delivery."""
    sketches = estimates.store_key_sketches(
        create_warehouse(spark, data_dir), read_feeds(spark, data_dir, FEEDS)
    )
    return estimates.estimate_distinct_keys(sketches)


def approx_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival lag of each delivery's rows and count those older than the archive retention period."""
    return estimates.estimate_feed_lag(read_feeds(spark, data_dir, FEEDS))


def approx_hot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that account for at least 0.1% of the core feed."""
    return estimates.find_hot_devices(read_table(spark, data_dir, CORE_FEED))


def predict_missing_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the role for circuit rows that lack one, and for the latest delivery as a test set."""
    return predictions.predict_roles(
        create_warehouse(spark, data_dir), read_table(spark, data_dir, CIRCUIT_FEED)
    )


def predict_missing_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service level for customer rows that lack one, and for the latest delivery as a test set."""
    inputs = read_tables(spark, data_dir, CUSTOMER_FEED, CIRCUIT_MASTER)
    return predictions.predict_service_levels(
        create_warehouse(spark, data_dir), *inputs
    )


def unusual_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by how far their circuits, cores and defects deviate from other devices of the same model."""
    return outliers.rank_outlier_devices(
        *read_tables(spark, data_dir, DEVICE_MASTER, CIRCUIT_MASTER, CORE_MASTER)
    )
