"""Buffer cores that arrive before their device and release them once it appears. The core load would drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from portledger.functions.text import is_non_empty
from portledger.operators.cleaning import union_by_name
from portledger.operators.joins import join_dimension
from portledger.plans.feeds import CORES, DEVICES
from portledger.plans.loads import Loads, known_devices
from portledger.session import run_concurrently
from portledger.sources.scratch import save
from portledger.sources.warehouse import Step, Warehouse
from portledger.streaming.deliveries import DeliveryBatch, StreamJob
from portledger.tables import CORE_FEED, DEVICE_FEED, DEVICE_MASTER, Table

KNOWN_DEVICES = Table("known_devices", {"epe_name": "string", "known_since": "date"})
PENDING_CORES = Table("parked_cores", CORE_FEED.types)
RELEASED_CORES = Table("released_cores", {**CORE_FEED.types, "released_on": "date"})


def _buffer_and_release_cores(step: Step, deliveries: DeliveryBatch) -> None:
    accepted_devices = Loads.by_delivery(
        step.read, deliveries.rows, deliveries.all_dates
    ).accepted(DEVICES)
    # Use the master only to bootstrap the state. Later it may contain a device without recording when it arrived.
    master = step.read(DEVICE_MASTER).filter(
        lit(not step.warehouse.holds(KNOWN_DEVICES))
    )
    stored_devices = step.read(KNOWN_DEVICES).withColumnRenamed(
        "known_since", "run_date"
    )
    devices = step.replace(
        KNOWN_DEVICES, known_devices(master, stored_devices, accepted_devices)
    )

    cores = union_by_name(
        [step.read(PENDING_CORES), deliveries.rows[CORES].filter(is_non_empty("ne_id"))]
    )
    cores = join_dimension(
        cores,
        devices.withColumnRenamed("known_since", "released_on"),
        {"ne_id": "epe_name"},
    )
    is_pending = isnull("released_on")
    early_arrivals = save(
        cores.filter(
            is_pending | (col("released_on") > col("delivery_date"))
        ).distinct()
    )
    run_concurrently(
        step.spark,
        lambda: step.replace(PENDING_CORES, early_arrivals.filter(is_pending)),
        lambda: step.append(RELEASED_CORES, early_arrivals.filter(~is_pending)),
    )


def early_cores(warehouse: Warehouse) -> DataFrame:
    """Return every core row that was ever buffered, with its buffering date and its release date (null if pending)."""
    cores = union_by_name(
        [warehouse.read(PENDING_CORES), warehouse.read(RELEASED_CORES)]
    )
    return cores.select(
        "arrival_seq", "ne_id", col("delivery_date").alias("parked_on"), "released_on"
    )


EARLY_CORES_JOB = StreamJob(
    "early_cores",
    {CORES: CORE_FEED.columns, DEVICES: DEVICE_FEED.columns},
    _buffer_and_release_cores,
)
