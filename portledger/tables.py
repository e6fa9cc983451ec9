"""Explicit schemas for the inventory tables. Schemas are never inferred, and columns are resolved by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its ordered columns with their Spark SQL types."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def text_columns(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == "string"]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())


def text(names: str) -> dict[str, str]:
    """Declare the space-separated ``names`` as string columns."""
    return dict.fromkeys(names.split(), "string")


ARRIVAL_COLUMNS = {"arrival_seq": "bigint", "delivery_date": "date"}
UPDATED_COLUMN = {"updated": "timestamp_ntz"}

# Column names match the source system exports. Numeric fields such as cards and ports arrive as free text.
_TRAFFIC_CLASS_COLUMNS = text(
    "internet consumer_internet multimedia_data business_internet economy standard_data mission_critical "
    "multimedia premier control network_control nbgh_plus_premier"
)
_CIRCUIT_COLUMNS = text(
    "bandwidth red_group_id upe_name upe_vendor upe_model upe_ip upe_card upe_slot upe_port upe_port_status "
    "epe_name epe_card epe_slot epe_port role product service_sla_slg physical_group_slg primary_no qos"
)
_CIRCUIT_FEED_ONLY_COLUMNS = ("upe_ip", "upe_card", "upe_slot", "upe_port", "product")
_CIRCUIT_MASTER_COLUMNS = {
    name: dtype
    for name, dtype in _CIRCUIT_COLUMNS.items()
    if name not in _CIRCUIT_FEED_ONLY_COLUMNS
}
_DEVICE_COLUMNS = text("customer_id ptt exc epe_name status vendor model_eq serial ip")
_CORE_COLUMNS = text(
    "cable_name type core_no core_status frame_name frame_location shelf_block row_no vertical "
    "ne_id ne_shelf ne_slot ne_port frame_name2 frame_location2 shelf_block2 row_no2 vertical2 access_port ne_id2"
)
_CUSTOMER_COLUMNS = (
    text("service_id status")
    | {"installation_date": "date"}
    | text(
        "billing_account billing_account_address billing_account_no customer_account"
    )
    | text("product commercial_slg installation_address")
)
_REPORT_COLUMNS = (
    text("bandwidth red_group_id upe_name upe_vendor upe_model upe_port_status")
    | text("epe_name epe_vendor epe_model epe_card epe_slot epe_port role")
    | text(
        "commercial_slg service_sla_slg physical_group_slg primary_no customer_account qos"
    )
    | _TRAFFIC_CLASS_COLUMNS
    | text(
        "epe_serial epe_ip epe_status cable_name core_no exc_abb zone_code wilayah_code region_code"
    )
    | text("faulty remark_code remark")
)

CIRCUIT_FEED = Table(
    "upe_staging",
    ARRIVAL_COLUMNS | _CIRCUIT_COLUMNS | _TRAFFIC_CLASS_COLUMNS | UPDATED_COLUMN,
)
CIRCUIT_ARCHIVE = Table(
    "upe_staging_hist", _CIRCUIT_COLUMNS | _TRAFFIC_CLASS_COLUMNS | UPDATED_COLUMN
)
CIRCUIT_MASTER = Table(
    "upe_main", text("red_id") | _CIRCUIT_MASTER_COLUMNS | _TRAFFIC_CLASS_COLUMNS
)

DEVICE_FEED = Table("epe_staging", ARRIVAL_COLUMNS | _DEVICE_COLUMNS | UPDATED_COLUMN)
DEVICE_ARCHIVE = Table("epe_staging_hist", _DEVICE_COLUMNS | UPDATED_COLUMN)
DEVICE_MASTER = Table("epe_main", text("epe_name") | _DEVICE_COLUMNS)

CORE_FEED = Table("flash_staging", ARRIVAL_COLUMNS | _CORE_COLUMNS | UPDATED_COLUMN)
CORE_ARCHIVE = Table("flash_staging_hist", _CORE_COLUMNS | UPDATED_COLUMN)
CORE_MASTER = Table("flash_main", text("flash_id") | _CORE_COLUMNS)

CUSTOMER_FEED = Table(
    "customer_profile_daily", ARRIVAL_COLUMNS | _CUSTOMER_COLUMNS | UPDATED_COLUMN
)
CUSTOMER_ARCHIVE = Table(
    "customer_profile_daily_hist", _CUSTOMER_COLUMNS | UPDATED_COLUMN
)
CUSTOMER_MASTER = Table(
    "customer_profile_main",
    text("customer_ref_id") | _CUSTOMER_COLUMNS | UPDATED_COLUMN,
)

GEOGRAPHY = Table("inv_detail", text("exc zone_code wilayah_code region_code"))
REPORT = Table("epe_detail", _REPORT_COLUMNS | UPDATED_COLUMN)
REPORT_HISTORY = Table("epe_detail_hist", REPORT.types)
LIVE_REPORT = Table("epe_detail_live", text("red_id") | _REPORT_COLUMNS)
ERROR_LOG = Table(
    "error_log",
    {"run_date": "date"} | text("table_name remarks") | {"occurrences": "bigint"},
)

MASTERS = (CIRCUIT_MASTER, DEVICE_MASTER, CORE_MASTER, CUSTOMER_MASTER)
ARCHIVES = (CIRCUIT_ARCHIVE, DEVICE_ARCHIVE, CORE_ARCHIVE, CUSTOMER_ARCHIVE)

# The composite key of a device port, as named in the circuit and cable core tables.
CIRCUIT_PORT_KEY = ("epe_name", "epe_card", "epe_slot", "epe_port")
CORE_PORT_KEY = ("ne_id", "ne_shelf", "ne_slot", "ne_port")
