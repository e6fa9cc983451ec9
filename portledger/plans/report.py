"""Build the circuit report: circuits on known devices, enriched with device, cabling, customer, geography and fault data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from portledger.functions.dates import timestamp_ntz_literal
from portledger.operators.cleaning import select_and_rename
from portledger.operators.dedup import one_per_key
from portledger.operators.joins import (
    join_aggregated,
    join_dimension,
    join_first_match,
    join_required,
)
from portledger.operators.packing import PackedColumns
from portledger.plans.faults import SOURCE_SYSTEM, with_faults
from portledger.sources.warehouse import Step
from portledger.tables import (
    CIRCUIT_PORT_KEY,
    CORE_PORT_KEY,
    LIVE_REPORT,
    MASTERS,
    REPORT,
    REPORT_HISTORY,
)

# Maps device column names to report column names.
DEVICE_COLUMNS = {
    "vendor": "epe_vendor",
    "model_eq": "epe_model",
    "serial": "epe_serial",
    "ip": "epe_ip",
    "status": "epe_status",
    "exc": "exc_abb",
}
CABLING_COLUMNS = ("cable_name", "core_no")
CUSTOMER_COLUMNS = ("customer_account", "commercial_slg")

DEVICE_JOIN_KEYS = {"epe_name": "epe_name"}
PORT_JOIN_KEYS = dict(zip(CIRCUIT_PORT_KEY, CORE_PORT_KEY))
SERVICE_JOIN_KEYS = {"red_group_id": "service_id"}


def profile_order() -> list[Column]:
    """Return the sort order that ranks a service's customer profiles. The report uses the first one."""
    return [lower("customer_ref_id")]


def select_preferred_profiles(customers: DataFrame) -> DataFrame:
    """Deduplicate customer profiles by service, keeping the one used in the report."""
    return one_per_key(customers, ["service_id"], profile_order())


def get_service_owners(customers: DataFrame) -> DataFrame:
    """Return each ``service`` and its ``customer`` as shown in the report, both lowercased."""
    return select_preferred_profiles(customers).selectExpr(
        "lower(service_id) AS service", "lower(customer_account) AS customer"
    )


def join_device_geography(
    devices: DataFrame, geography: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Rename device columns for the report and join to geography on the exchange, giving one row per match.

    ``also`` lists additional device columns to keep.
    """
    renamed_df = select_and_rename(
        devices, DEVICE_JOIN_KEYS | DEVICE_COLUMNS | {name: name for name in also}
    )
    return join_dimension(renamed_df, geography, {"exc_abb": "exc"})


def report_rows(
    circuits: DataFrame,
    devices: DataFrame,
    cores: DataFrame,
    customers: DataFrame,
    geography: DataFrame,
    source: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Return the report rows with the circuit key and no timestamp. ``source`` is the system named in fault remarks.

    Cores and profiles are reduced to one row per port and per service before the joins. The cable lists can be long,
    so they are joined last to avoid shuffling a copy per circuit. Columns not needed by the joins stay packed.
    """
    profiles_df = customers.selectExpr(
        "service_id", "customer_ref_id", *CUSTOMER_COLUMNS
    )
    sites_df = join_device_geography(devices, geography)
    circuit_payload = PackedColumns.of(
        "_circuit", circuits, but=["red_id", *SERVICE_JOIN_KEYS, *PORT_JOIN_KEYS]
    )
    site_payload = PackedColumns.of("_site", sites_df, but=DEVICE_JOIN_KEYS.values())
    joined_df = join_first_match(
        circuit_payload.pack(circuits), profiles_df, SERVICE_JOIN_KEYS, profile_order()
    )
    joined_df = join_required(joined_df, site_payload.pack(sites_df), DEVICE_JOIN_KEYS)
    joined_df = join_aggregated(joined_df, cores, PORT_JOIN_KEYS, CABLING_COLUMNS)
    return with_faults(
        site_payload.unpack(circuit_payload.unpack(joined_df)), source
    ).selectExpr(*LIVE_REPORT.columns)


def build_report(
    master_dfs: Sequence[DataFrame],
    geography: DataFrame,
    run_time: datetime,
    source: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Build the report from the circuit, device, core and customer masters, with ``updated`` set to ``run_time``."""
    return (
        report_rows(*master_dfs, geography, source=source)
        .drop("red_id")
        .withColumn("updated", timestamp_ntz_literal(run_time))
    )


def snapshot_report(step: Step) -> None:
    """Append the current report to the history table, which is never purged."""
    step.append_table(REPORT_HISTORY, REPORT)


def publish_report(
    step: Step, geography: DataFrame, run_time: datetime, source: str = SOURCE_SYSTEM
) -> None:
    """Snapshot the current report to the history table, then overwrite it with one built from the master tables."""
    snapshot_report(step)
    step.replace(
        REPORT,
        build_report(
            [step.read(master) for master in MASTERS], geography, run_time, source
        ),
    )
