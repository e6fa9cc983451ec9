"""Peer-group outlier detection for devices, to surface inventory errors that no rule covers.

Peers are devices of the same model. Each feature is converted to a z-score against the peer baseline. Size features
use the median and interquartile range, which are robust to outliers. Defect counts are compared with the peer rate
in a way that accounts for sample size: one bad circuit out of one is less anomalous than thirty out of forty.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    lower,
    percentile_approx,
    sqrt,
    struct,
)

from portledger.functions.numbers import bandwidth_kbps
from portledger.functions.text import identifier, null_if_empty, text_in
from portledger.operators.classify import fault_code
from portledger.operators.joins import join_dimension
from portledger.operators.keys import length_prefixed_key
from portledger.plans.faults import port_faults
from portledger.sources.scratch import save
from portledger.tables import CORE_PORT_KEY

# Maps each defect count column to the denominator column of its rate.
DEFECT_DENOMINATORS = {
    "bad_circuit_ports": "circuits",
    "missing_roles": "circuits",
    "unreadable_bandwidths": "circuits",
    "faulty_cores": "cores",
    "unplaced_cores": "cores",
    "looped_cores": "cores",
}
# Each model's baseline is shrunk towards the fleet-wide baseline, a prior weighted as this many devices.
FLEET_PRIOR_WEIGHT = 3
# Floor on the log-scale spread of a size feature, so that near-identical peers do not inflate small differences.
MIN_SPREAD = 0.25
_IQR_PER_STDDEV = 1.349


def build_device_features(
    devices: DataFrame, circuits: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return each named device with its model, its circuit and core counts, and a count per defect type."""
    device = lower("epe_name").alias("device")
    circuit_counts = circuits.groupBy(device).agg(
        count("*").alias("circuits"),
        count(fault_code(port_faults())).alias("bad_circuit_ports"),
        count_if(null_if_empty("role").isNull()).alias("missing_roles"),
        count_if(bandwidth_kbps("bandwidth").isNull()).alias("unreadable_bandwidths"),
    )
    core_counts = cores.groupBy(lower("ne_id").alias("device")).agg(
        count("*").alias("cores"),
        count_if(text_in("core_status", ["Faulty"])).alias("faulty_cores"),
        count_if(length_prefixed_key(CORE_PORT_KEY).isNull()).alias("unplaced_cores"),
        count_if(lower("ne_id") == lower("ne_id2")).alias("looped_cores"),
    )
    device_models = devices.select(
        device, identifier("model_eq").alias("model")
    ).dropna(subset=["device"])
    return (
        device_models.join(circuit_counts, "device", "left")
        .join(core_counts, "device", "left")
        .fillna(0)
    )


def _size_features() -> dict[str, Column]:
    return {
        "circuit_count": log1p("circuits"),
        "cores_per_circuit": log1p("cores") - log1p("circuits"),
    }


def _baseline_stats() -> Column:
    """Aggregate a group's size quartiles and defect rates. A pseudocount of 0.5 keeps rates away from 0 and 1."""
    quartiles = [
        percentile_approx(feature, [0.25, 0.5, 0.75]).alias(name)
        for name, feature in _size_features().items()
    ]
    rates = [
        ((F.sum(name) + 0.5) / (F.sum(denominator) + 1)).alias(name)
        for name, denominator in DEFECT_DENOMINATORS.items()
    ]
    return struct(count("*").alias("peers"), *quartiles, *rates)


def _shrink_to_fleet(stat: str) -> Column:
    """Return the weighted average of a ``_baseline_stats`` statistic for the device's model and for the fleet."""
    peer_count = col("usual.peers")
    return (
        peer_count * expr(f"usual.{stat}") + FLEET_PRIOR_WEIGHT * expr(f"fleet.{stat}")
    ) / (peer_count + FLEET_PRIOR_WEIGHT)


def _feature_deviations() -> dict[str, Column]:
    deviations = {}
    for name, feature in _size_features().items():
        q1, median, q3 = (_shrink_to_fleet(f"{name}[{i}]") for i in range(3))
        spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(MIN_SPREAD))
        deviations[name] = F.abs(feature - median) / spread
    for name, denominator in DEFECT_DENOMINATORS.items():
        # Anscombe transform: the square root of a count has a standard deviation of about 0.5 regardless of its mean.
        # Clamp at zero because fewer defects than expected is not an anomaly.
        expected = _shrink_to_fleet(name) * col(denominator)
        deviations[name] = greatest(
            2 * (sqrt(col(name) + 3 / 8) - sqrt(expected + 3 / 8)), lit(0.0)
        )
    return deviations


def score_devices(
    devices: DataFrame, circuits: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return each named device's ``score`` (L2 norm of its feature deviations) and top contributor, ``main_trait``."""
    features = save(build_device_features(devices, circuits, cores))
    # Devices without a model form their own peer group.
    peer_group = coalesce("model", lit("")).alias("peer_group")
    model_baselines = features.groupBy(peer_group).agg(_baseline_stats().alias("usual"))
    with_baselines = join_dimension(
        features.select("*", peer_group), model_baselines, ["peer_group"]
    )
    with_baselines = with_baselines.withColumn(
        "fleet", features.agg(_baseline_stats()).scalar()
    )
    deviations = _feature_deviations()
    labelled_deviations = [
        struct(value.alias("deviation"), lit(name).alias("trait"))
        for name, value in deviations.items()
    ]
    return with_baselines.select(
        "device",
        "model",
        "usual.peers",
        F.round(
            sqrt(reduce(add, (value**2 for value in deviations.values()))), 2
        ).alias("score"),
        greatest(*labelled_deviations)["trait"].alias("main_trait"),
        "circuits",
        "cores",
        *DEFECT_DENOMINATORS,
    )


def rank_outlier_devices(
    devices: DataFrame, circuits: DataFrame, cores: DataFrame
) -> DataFrame:
    """Rank all named devices by score, with ``place`` 1 for the highest. Ties share a rank.

    Ranks are derived from the device count per score, which avoids a single-partition window over all devices.
    """
    scored = save(score_devices(devices, circuits, cores))
    cumulative_count = F.sum("count").over(Window.orderBy(desc("score")))
    ranks = (
        scored.groupBy("score")
        .count()
        .select("score", (cumulative_count - col("count") + 1).alias("place"))
    )
    return (
        join_dimension(scored, ranks, ["score"])
        .select("place", *scored.columns)
        .orderBy("place", "device")
    )
