"""Reconcile the master tables against each other. Rows are pre-aggregated by key before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
    zeroifnull,
)

from portledger.functions.text import identifier, plain_spelling
from portledger.operators.cleaning import union_by_name
from portledger.operators.joins import drop_referenced, join_required
from portledger.operators.keys import aggregate_by
from portledger.plans.report import PORT_JOIN_KEYS, profile_order
from portledger.tables import CIRCUIT_PORT_KEY, CORE_PORT_KEY

PORT_COLUMNS = ("device", "card", "slot", "port")


def reconcile_services(circuits: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile network and billing per service, flagging unbilled services, missing circuits and level mismatches."""
    level_counts = circuits.groupBy(
        identifier("red_group_id").alias("service"),
        lower("service_sla_slg").alias("level"),
    ).count()
    network = level_counts.groupBy("service").agg(
        F.sum("count").alias("circuits"),
        F.sum(when(isnotnull("level"), col("count"))).alias("with_level"),
    )
    billing = customers.groupBy(identifier("service_id").alias("service")).agg(
        count("*").alias("profiles"),
        min_by("commercial_slg", struct(*profile_order())).alias("commercial_slg"),
    )
    services = network.join(billing, "service", "full").filter(isnotnull("service"))
    services = services.withColumn("level", lower("commercial_slg")).join(
        level_counts, ["service", "level"], "left"
    )
    services = services.fillna(0, ["circuits", "profiles", "with_level", "count"])

    mismatch_count = when(isnull("level"), 0).otherwise(
        col("with_level") - col("count")
    )
    outcome = (
        when(col("profiles") == 0, "not_billed")
        .when(col("circuits") == 0, "no_circuit")
        .when(mismatch_count > 0, "level_mismatch")
        .otherwise("matched")
    )
    return services.select(
        "service",
        "circuits",
        "profiles",
        "commercial_slg",
        mismatch_count.alias("mismatched_circuits"),
        outcome.alias("outcome"),
    )


def reconcile_ports(circuits: DataFrame, cores: DataFrame) -> DataFrame:
    """Reconcile circuits and cabling per device port, flagging ports with multiple services, no circuit or no core."""
    circuit_ports = circuits.select(
        *map(lower, (*CIRCUIT_PORT_KEY, "red_group_id"))
    ).toDF(*PORT_COLUMNS, "service")
    core_ports = (
        cores.select(*map(lower, CORE_PORT_KEY))
        .toDF(*PORT_COLUMNS)
        .withColumn("is_core", lit(True))
    )
    ports = (
        union_by_name([circuit_ports, core_ports])
        .dropna(subset=PORT_COLUMNS)
        .groupBy(*PORT_COLUMNS)
        .agg(
            count_if(isnull("is_core")).alias("circuits"),
            count_distinct("service").alias("services"),
            count("is_core").alias("cores"),
        )
    )
    outcome = (
        when(col("services") > 1, "contested")
        .when(col("circuits") == 0, "no_circuit")
        .when(col("cores") == 0, "no_core")
        .otherwise("matched")
    )
    return ports.withColumn("outcome", outcome)


def near_miss_ports(circuits: DataFrame, cores: DataFrame) -> DataFrame:
    """Return circuits that have no cabling in the report but match a core once the port key is normalized."""

    def normalize_port_key(df: DataFrame, port_key: tuple[str, ...]) -> DataFrame:
        normalized = {
            name: plain_spelling(column) for name, column in zip(PORT_COLUMNS, port_key)
        }
        return df.withColumns(normalized | {"spelling": concat_ws("/", *port_key)})

    aggregations = [F.min("spelling").alias("cabled_as"), count("*").alias("cores")]
    core_ports = aggregate_by(
        normalize_port_key(cores, CORE_PORT_KEY), PORT_COLUMNS, *aggregations
    )
    unmatched = normalize_port_key(
        drop_referenced(circuits, cores, PORT_JOIN_KEYS), CIRCUIT_PORT_KEY
    )
    return join_required(unmatched, core_ports, PORT_COLUMNS).selectExpr(
        "red_id", "spelling AS position", "cabled_as", "cores"
    )


def reconcile_geography(
    circuits: DataFrame, devices: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return exchanges that are missing or duplicated in ``geography``, with counts of affected devices and circuits."""
    device = lower("epe_name").alias("device")
    exchange = lower("exc").alias("exchange")
    device_exchanges = devices.select(device, exchange).filter(isnotnull("device"))
    exchange_usage = (
        device_exchanges.join(circuits.groupBy(device).count(), "device", "left")
        .groupBy("exchange")
        .agg(count("*").alias("devices"), zeroifnull(F.sum("count")).alias("circuits"))
    )
    match_count = zeroifnull("count")
    return (
        exchange_usage.join(geography.groupBy(exchange).count(), "exchange", "left")
        .filter(match_count != 1)
        .select(
            "exchange",
            match_count.alias("geography_rows"),
            "devices",
            "circuits",
            (col("circuits") * greatest(match_count - 1, lit(0))).alias(
                "extra_report_rows"
            ),
        )
    )
