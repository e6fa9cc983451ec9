"""Cable-cut impact and redundancy analysis. Services and cables are joined on device port.

A direct many-to-many join would grow quadratically on hot ports. Instead, each owner (a cable or a service) is
assigned a *bundle*: its busiest port plus any others that are hot on both sides of the join. Owners with the same
bundle share one pre-aggregated total, and only their remaining ports are joined individually. Those matches are then
checked against the bundle to avoid double counting, so the result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from portledger.functions.text import identifier, text_in
from portledger.operators.cleaning import union_by_name
from portledger.operators.joins import join_dimension, join_required, mark_referenced
from portledger.operators.keys import length_prefixed_key
from portledger.plans.report import get_service_owners
from portledger.sources.scratch import save
from portledger.tables import CIRCUIT_PORT_KEY, CORE_PORT_KEY

WORKING_ROLES = ("PRIMARY", "ACTIVE")
STANDBY_ROLES = ("SECONDARY", "PASSIVE")
# A port with at most this many rows on either side is cheap to join directly. The value only affects performance.
_BUNDLE_THRESHOLD = 16


def _cables_per_port(cores: DataFrame) -> DataFrame:
    endpoints = cores.select(
        length_prefixed_key(CORE_PORT_KEY).alias("port"),
        identifier("cable_name").alias("cable"),
    )
    return endpoints.dropna().distinct()


class _PortBundles(NamedTuple):
    """The owner-to-``bundle`` mapping, each bundle's ports, and each owner's unbundled ports with its bundle ID."""

    owners: DataFrame
    ports: DataFrame
    other_ports: DataFrame


def _bundle_ports(
    ports: DataFrame, owner_column: str, other_side: DataFrame
) -> _PortBundles:
    """Split distinct (owner, port, attributes) rows into bundled and unbundled. A bundle ID is a 128-bit hash of its rows."""
    ports, hash_columns = save(ports), [
        name for name in ports.columns if name != owner_column
    ]
    by_port = union_by_name(
        [
            ports.selectExpr("port", "1 AS owner"),
            other_side.selectExpr("port", "1 AS rider"),
        ]
    ).groupBy("port")
    port_counts = by_port.agg(
        count("owner").alias("owners"), count("rider").alias("riders")
    ).filter("riders > 0")
    with_counts = join_required(ports, port_counts, ["port"])
    busiest_ports = with_counts.groupBy(owner_column).agg(
        F.max(struct("riders", "port")).alias("busiest")
    )
    # Bundle a port if joining it directly for all of its owners would cost more than an additional bundle.
    bundle_condition = f"port = busiest.port OR least(owners, riders) > {_BUNDLE_THRESHOLD} AND double(owners) * riders > busiest.riders"
    flagged = save(
        join_required(with_counts, busiest_ports, [owner_column]).selectExpr(
            owner_column, *hash_columns, f"{bundle_condition} AS bundled"
        )
    )
    hash_parts = [bit_xor(xxhash64(lit(seed), *hash_columns)) for seed in (1, 2)]
    owners = save(
        flagged.filter("bundled")
        .groupBy(owner_column)
        .agg(concat_ws(":", *hash_parts).alias("bundle"))
    )
    with_bundle_id = join_required(flagged, owners, [owner_column])
    return _PortBundles(
        owners,
        with_bundle_id.filter("bundled").select("bundle", *hash_columns).distinct(),
        with_bundle_id.filter("NOT bundled"),
    )


def _sum_counts(dfs: list[DataFrame], key: str, count_columns: list[str]) -> DataFrame:
    totals = [
        zeroifnull(F.sum(col(name).cast("bigint"))).alias(name)
        for name in count_columns
    ]
    return union_by_name(dfs).groupBy(key).agg(*totals)


def _services_per_port(circuits: DataFrame, customers: DataFrame) -> DataFrame:
    """Count circuits per port and service (``riding``), and add the service's total (``in_all``) and customer."""
    endpoints = circuits.select(
        length_prefixed_key(CIRCUIT_PORT_KEY).alias("port"),
        identifier("red_group_id").alias("service"),
    )
    service_totals = endpoints.groupBy("service").agg(count("*").alias("in_all"))
    port_services = (
        endpoints.dropna(subset=["port"])
        .groupBy("port", "service")
        .agg(count("*").alias("riding"))
    )
    return join_dimension(
        port_services,
        service_totals.join(get_service_owners(customers), "service", "left"),
        ["service"],
    )


def _services_per_port_group(
    ports: DataFrame, port_services: DataFrame, *keys: str
) -> DataFrame:
    """Roll up the output of ``_services_per_port`` to groups of ports with the same ``keys``."""
    grouped = join_required(ports, port_services, ["port"]).groupBy(
        *keys, "service", "in_all", "customer"
    )
    return grouped.agg(F.sum("riding").alias("riding"))


def _unbundled_impact(
    cable_services: DataFrame, bundle_services: DataFrame
) -> DataFrame:
    """Return, per cable, the counts that the services on its unbundled ports add to its bundle's totals."""
    cable_services = join_dimension(
        cable_services,
        bundle_services.selectExpr("bundle", "service", "riding AS in_bundle"),
        ["bundle", "service"],
    )
    cable_services = mark_referenced(
        cable_services, bundle_services, ["bundle", "customer"], "customer_in_bundle"
    )
    return cable_services.groupBy("cable").agg(
        F.sum("riding").alias("circuits"),
        count_if(isnotnull("service") & isnull("in_bundle")).alias("services"),
        count_if(col("riding") + zeroifnull("in_bundle") == col("in_all")).alias(
            "services_lost"
        ),
        count_distinct(when(~col("customer_in_bundle"), col("customer"))).alias(
            "customers"
        ),
    )


def compute_cable_cut_impact(
    circuits: DataFrame, cores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count the circuits, services and customers on each cable in use, and the services with no circuit elsewhere."""
    port_services = save(_services_per_port(circuits, customers))
    bundles = _bundle_ports(_cables_per_port(cores), "cable", port_services)
    bundle_services = save(
        _services_per_port_group(bundles.ports, port_services, "bundle")
    )
    bundle_totals = bundle_services.groupBy("bundle").agg(
        F.sum("riding").alias("circuits"),
        count("service").alias("services"),
        count_if(col("riding") == col("in_all")).alias("services_lost"),
        count_distinct("customer").alias("customers"),
    )
    unbundled_totals = _unbundled_impact(
        _services_per_port_group(bundles.other_ports, port_services, "cable", "bundle"),
        bundle_services,
    )
    partial_counts = [
        join_required(bundles.owners, bundle_totals, ["bundle"]),
        unbundled_totals,
    ]
    return _sum_counts(
        partial_counts, "cable", ["circuits", "services", "services_lost", "customers"]
    )


def _role_flags() -> list[Column]:
    """Return aggregates that flag whether a group has any working circuit and any standby circuit."""
    return [bool_or(role).alias(role) for role in ("working", "standby")]


def _count_shared_cables(endpoints: DataFrame, cores: DataFrame) -> DataFrame:
    """Return partial ``shared_cables`` counts that sum, per service, to the number of cables used by both roles."""
    cables = save(_cables_per_port(cores))
    bundles = _bundle_ports(
        endpoints.filter("working OR standby")
        .groupBy("service", "port")
        .agg(*_role_flags()),
        "service",
        cables,
    )
    bundle_cables = save(
        join_required(bundles.ports, cables, ["port"])
        .groupBy("bundle", "cable")
        .agg(*_role_flags())
    )
    bundle_totals = (
        bundle_cables.filter("working AND standby")
        .groupBy("bundle")
        .agg(count("*").alias("shared_cables"))
    )

    unbundled_cables = (
        join_required(bundles.other_ports, cables, ["port"])
        .groupBy("service", "bundle", "cable")
        .agg(*_role_flags())
    )
    unbundled_cables = join_dimension(
        unbundled_cables,
        bundle_cables.toDF("bundle", "cable", "works", "waits"),
        ["bundle", "cable"],
    ).fillna(False)
    additional_shared = unbundled_cables.filter(
        "(working OR works) AND (standby OR waits) AND NOT (works AND waits)"
    )
    return union_by_name(
        [
            join_required(bundles.owners, bundle_totals, ["bundle"]),
            additional_shared.selectExpr("service", "1 shared_cables"),
        ]
    )


def check_redundancy(circuits: DataFrame, cores: DataFrame) -> DataFrame:
    """Check whether each service has both working and standby circuits, and whether they share a device or cable."""
    endpoints = circuits.select(
        identifier("red_group_id").alias("service"),
        identifier("epe_name").alias("device"),
        length_prefixed_key(CIRCUIT_PORT_KEY).alias("port"),
        text_in("role", WORKING_ROLES).eqNullSafe(True).alias("working"),
        text_in("role", STANDBY_ROLES).eqNullSafe(True).alias("standby"),
    ).dropna(subset=["service"])
    device_counts = endpoints.groupBy("service", "device").agg(
        *[count_if(role).alias(role) for role in ("working", "standby")],
        (isnotnull("device") & bool_or("working") & bool_or("standby")).alias(
            "shared_devices"
        ),
    )
    redundancy_status = (
        when(least("working", "standby") == 0, "unprotected")
        .when(col("shared_devices") > 0, "same_device")
        .when(col("shared_cables") > 0, "same_cable")
        .otherwise("diverse")
    )
    count_columns = ["working", "standby", "shared_devices", "shared_cables"]
    return _sum_counts(
        [device_counts, _count_shared_cables(endpoints, cores)],
        "service",
        count_columns,
    ).withColumn("verdict", redundancy_status)
