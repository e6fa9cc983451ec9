"""Fault classification rules for circuit records. Later rules take precedence over earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from portledger.functions.numbers import lenient_number
from portledger.operators.classify import Fault, classify_faults, matched_codes
from portledger.operators.joins import join_dimension, join_required

# Downstream consumers of the report match on the prefix, codes and remarks below.
CODE_PREFIX = "REMM-IVDB-"
SOURCE_SYSTEM = "source inventory"
MAX_CARD_NUMBER = 30


def device_faults(source: str = SOURCE_SYSTEM) -> list[Fault]:
    """Return the fault rules for a known device. These faults apply to all of its circuits."""
    return [
        Fault(
            "01478", f"IP address EPE/NPE not available from {source}", isnull("epe_ip")
        )
    ]


def port_faults(source: str = SOURCE_SYSTEM) -> list[Fault]:
    """Return the fault rules for a circuit's card, slot and port."""
    return [
        Fault("01479", f"EPE/NPE card not available from {source}", isnull("epe_card")),
        Fault("01480", f"EPE/NPE slot not available from {source}", isnull("epe_slot")),
        Fault("01481", f"EPE/NPE port not available from {source}", isnull("epe_port")),
        Fault(
            "01487",
            f"EPE/NPE card not available from {source}",
            lenient_number("epe_card") > MAX_CARD_NUMBER,
        ),
        Fault("01488", f"EPE/NPE card not available from {source}", isnull("epe_card")),
    ]


def with_faults(circuits_df: DataFrame, source: str = SOURCE_SYSTEM) -> DataFrame:
    """Classify faults for circuits on known devices. Expects the device's IP address in ``epe_ip``."""
    return classify_faults(
        circuits_df, device_faults(source) + port_faults(source), CODE_PREFIX
    )


def get_reported_circuits(circuits_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Return one row per reported circuit with its fault classification, skipping the report's other lookups."""
    device_ips_df = devices_df.select("epe_name", col("ip").alias("epe_ip"))
    return with_faults(join_required(circuits_df, device_ips_df, ["epe_name"]))


def explain_faults(
    circuits_df: DataFrame, devices_df: DataFrame, source: str = SOURCE_SYSTEM
) -> DataFrame:
    """Return all ``matched_codes`` and the assigned code for every circuit, including those on unknown devices."""
    device_ips_df = devices_df.select(
        "epe_name", col("ip").alias("epe_ip"), lit(True).alias("device_known")
    )
    is_known_device = isnotnull("device_known")
    faults = [
        Fault("01474", f"EPE/NPE info not available from {source}", ~is_known_device),
        *[
            Fault(fault.code, fault.remark, is_known_device & fault.applies)
            for fault in device_faults(source)
        ],
        *port_faults(source),
    ]
    return classify_faults(
        join_dimension(circuits_df, device_ips_df, ["epe_name"]), faults, CODE_PREFIX
    ).select(
        "red_id",
        lenient_number("epe_card").alias("card_number"),
        matched_codes(faults).alias("matched_codes"),
        "remark_code",
        "faulty",
    )
