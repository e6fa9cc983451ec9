"""Capacity utilization of cables and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count, count_if, isnull, lower

from portledger.functions.numbers import bandwidth_kbps
from portledger.functions.text import identifier, text_in
from portledger.operators.keys import length_prefixed_key
from portledger.tables import CORE_PORT_KEY


def compute_core_usage(cores: DataFrame) -> DataFrame:
    """Count each cable's cores: total, used, fully spare, and double-booked (on two ports of the same device)."""
    normalized = cores.select(
        identifier("cable_name").alias("cable"),
        identifier("core_no").alias("core"),
        lower("ne_id").alias("device"),
        length_prefixed_key(CORE_PORT_KEY).alias("port"),
        text_in("core_status", ["Used"]).alias("used"),
        text_in("core_status", ["Spare"]).eqNullSafe(True).alias("spare"),
    ).dropna(subset=["cable", "core"])
    status_aggs = [bool_or("used").alias("used"), bool_and("spare").alias("spare")]
    endpoints = normalized.groupBy("cable", "core", "device").agg(
        *status_aggs, (F.min("port") != F.max("port")).alias("twice")
    )
    per_core = endpoints.groupBy("cable", "core").agg(
        *status_aggs, bool_or("twice").alias("twice")
    )
    return per_core.groupBy("cable").agg(
        count("*").alias("cores"),
        count_if("used").alias("used_cores"),
        count_if("spare").alias("spare_cores"),
        count_if("twice").alias("double_booked_cores"),
        (count_if("used") / count("*")).alias("used_share"),
    )


def compute_bandwidth_load(circuits: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's sold bandwidth in kbit/s and its count of circuits with missing or unparseable bandwidth."""
    device = lower("epe_name").alias("device")
    bandwidths = circuits.select(device, bandwidth_kbps("bandwidth").alias("kbps"))
    totals = bandwidths.groupBy("device").agg(
        count("*").alias("circuits"),
        count_if(isnull("kbps")).alias("unreadable_circuits"),
        F.sum("kbps").cast("double").alias("total_kbps"),
        F.max("kbps").cast("double").alias("max_kbps"),
    )
    device_loads = devices.select(device).dropna().join(totals, "device", "left")
    return device_loads.fillna(0, ["circuits", "unreadable_circuits", "total_kbps"])
