"""Breakdowns of the report's faults by location, by customer and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    size,
    struct,
    upper,
    when,
    xxhash64,
)

from portledger.functions.dates import date_array
from portledger.operators.classify import fault_code
from portledger.operators.dedup import top_n_per_key
from portledger.operators.joins import join_dimension, join_required
from portledger.plans.faults import (
    device_faults,
    port_faults,
    get_reported_circuits,
    with_faults,
)
from portledger.plans.feeds import CIRCUITS, DEVICES
from portledger.plans.loads import Loads
from portledger.plans.report import get_service_owners

AREA_CODES = ("region_code", "wilayah_code", "zone_code")
AREA_LEVELS = ("total", "region", "territory", "zone")


def _normalize_area_code(code: str) -> Column:
    return coalesce(upper(code), lit("UNKNOWN"))


def count_faults_per_device(circuits: DataFrame, devices: DataFrame) -> DataFrame:
    """Return ``exc``, ``circuits`` and ``faulty_circuits`` for each known ``device`` that has circuits.

    Circuits are aggregated before the join, so hub devices do not skew it.
    """
    device = lower("epe_name").alias("device")
    counts = circuits.groupBy(device).agg(
        count("*").alias("circuits"),
        count(fault_code(port_faults())).alias("bad_ports"),
    )
    joined = counts.join(
        devices.select(device, "exc", col("ip").alias("epe_ip")), "device"
    )
    faulty_count = when(
        fault_code(device_faults()).isNull(), col("bad_ports")
    ).otherwise(col("circuits"))
    return joined.select(
        "device", "exc", "circuits", faulty_count.alias("faulty_circuits")
    )


def fault_rollup(
    circuits: DataFrame, devices: DataFrame, geography: DataFrame
) -> DataFrame:
    """Roll up report row counts and fault share by zone, territory, region and total. Rolled-up codes are ''."""
    with_geography = join_dimension(
        count_faults_per_device(circuits, devices), geography, ["exc"]
    )
    level_index = len(AREA_CODES) - bit_count(grouping_id())
    totals = (
        with_geography.withColumns(
            {code: _normalize_area_code(code) for code in AREA_CODES}
        )
        .rollup(*AREA_CODES)
        .agg(
            lit(list(AREA_LEVELS))[level_index].alias("level"),
            F.sum("circuits").alias("report_rows"),
            F.sum("faulty_circuits").alias("faulty_rows"),
            count_distinct("device").alias("devices"),
        )
    )
    fault_share = (col("faulty_rows") / col("report_rows")).alias("fault_share")
    return totals.fillna("", AREA_CODES).select(
        "level", *AREA_CODES, "report_rows", "faulty_rows", "devices", fault_share
    )


def get_top_faulty_devices(
    circuits: DataFrame, devices: DataFrame, geography: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` devices with the most faulty circuits in each region."""
    regions = geography.select(
        lower("exc").alias("exc"),
        _normalize_area_code("region_code").alias("region_code"),
    ).distinct()
    faulty_devices = count_faults_per_device(circuits, devices).filter(
        col("faulty_circuits") > 0
    )
    with_region = join_dimension(faulty_devices, regions, ["exc"]).withColumn(
        "region_code", _normalize_area_code("region_code")
    )
    top_devices = top_n_per_key(
        with_region, ["region_code"], [desc("faulty_circuits"), "device"], top_n
    )
    return top_devices.select(
        "region_code", "place", "device", "circuits", "faulty_circuits"
    )


def compute_customer_exposure(
    circuits: DataFrame, devices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each customer's services with at least one faulty circuit record, and those with only faulty records."""
    faulty_count = col("faulty_circuits")
    services = (
        get_reported_circuits(circuits, devices)
        .groupBy(lower("red_group_id").alias("service"))
        .agg(
            count("*").alias("circuits"),
            count_if(col("faulty") == "1").alias("faulty_circuits"),
        )
    )
    return (
        services.join(get_service_owners(customers).dropna(), "service")
        .groupBy("customer")
        .agg(
            F.sum("circuits").alias("circuits"),
            F.sum(faulty_count).alias("faulty_circuits"),
            count("*").alias("services"),
            count_if(faulty_count > 0).alias("affected_services"),
            count_if(faulty_count == col("circuits")).alias("fully_affected_services"),
        )
    )


def detect_fault_changes(loads: Loads) -> DataFrame:
    """Diff the report before and after the loads, labelling circuits as added, removed, broken, repaired or recoded."""
    before = get_reported_circuits(
        loads.masters(CIRCUITS.master), loads.masters(DEVICES.master)
    )
    after = get_reported_circuits(loads.master(CIRCUITS), loads.master(DEVICES))
    old_code = col("old_code")
    new_code = col("new_code")
    codes = before.select("red_id", col("remark_code").alias("old_code")).join(
        after.select("red_id", col("remark_code").alias("new_code")), "red_id", "full"
    )
    change_type = (
        when(old_code.isNull(), "added")
        .when(new_code.isNull(), "removed")
        .when(old_code == "", "broken")
        .when(new_code == "", "repaired")
        .otherwise("recoded")
    )
    return codes.filter(~old_code.eqNullSafe(new_code)).withColumn(
        "change", change_type
    )


def fault_age(loads: Loads) -> DataFrame:
    """Return the circuits that are faulty on the last run date, with the start of their current fault streak.

    Instead of building a report per day, this intersects the validity intervals of circuit and device versions.
    Each circuit has at most one interval per run date.
    """
    circuits = loads.versions(CIRCUITS)
    devices = loads.versions(DEVICES).select(
        "epe_name",
        col("ip").alias("epe_ip"),
        struct("run_date", "replaced_on").alias("device"),
    )
    run_dates = date_array(loads.run_dates)
    intervals = join_required(circuits, devices, ["epe_name"]).withColumns(
        {
            "start": greatest("run_date", "device.run_date", array_min(run_dates)),
            "end": least("replaced_on", "device.replaced_on"),
        }
    )
    is_current = isnull("end")
    faulty_intervals = with_faults(
        intervals.filter(is_current | (col("start") < col("end")))
    ).filter(col("faulty") == "1")
    # Gaps and islands: the current streak begins at the latest start that is not the end of another faulty interval.
    streaks = faulty_intervals.groupBy(lower("red_id").alias("circuit")).agg(
        F.max(when(is_current, col("remark_code"))).alias("remark_code"),
        array_max(array_except(collect_list("start"), collect_list("end"))).alias(
            "faulty_since"
        ),
    )
    faulty_runs = size(
        F.filter(run_dates, lambda run_date: run_date >= col("faulty_since"))
    ).cast("bigint")
    return streaks.withColumn("faulty_runs", faulty_runs).filter(
        isnotnull("remark_code") & (col("faulty_runs") > 0)
    )


def sample_circuits_per_fault(
    circuits: DataFrame, devices: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` circuits per fault code, ordering by a hash of the key for deterministic results."""
    circuit_codes = get_reported_circuits(circuits, devices).select(
        "red_id", "remark_code"
    )
    sampled = top_n_per_key(
        circuit_codes,
        ["remark_code"],
        [xxhash64(lit(seed), "red_id"), "red_id"],
        sample_size,
    )
    populations = circuit_codes.groupBy("remark_code").agg(
        count("*").alias("population")
    )
    return sampled.join(populations, "remark_code").select(
        "red_id", "remark_code", "population"
    )
