"""Definitions of the four feeds: their target tables, keys and ordered cleaning and validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull

from portledger import tables
from portledger.functions.text import (
    INTEGER_PATTERN,
    composite_key,
    is_integer_text,
    exceeds_byte_length,
    matches_pattern,
    text_in,
)
from portledger.operators.cleaning import (
    blank_to_null,
    canonicalize,
    null_invalid,
    null_where,
    remove_text,
    sentinel_to_null,
)
from portledger.operators.rules import Check, Repair, Rule
from portledger.tables import Table

# Values accepted by the inventory, and the placeholders that source systems send for missing values.
FORMER_NOKIA_NAMES = ("ALCATEL", "ALCATEL-LUCENT", "LUCENT")
DEVICE_VENDORS = ("HUAWEI", "NOKIA")
LIVE_DEVICE_STATUSES = ("In Service", "Pending Installation")
LIVE_PORT_STATUSES = ("Activated", "Available", "In Service")
CIRCUIT_ROLES = ("PRIMARY", "SECONDARY", "ACTIVE", "PASSIVE")
CUSTOMER_STATUSES = ("Active", "Inactive")
PORT_PLACEHOLDERS = ("", "?")
BILLING_ACCOUNT_SENTINELS = ("0",)

# Name patterns and size limits of the source systems.
SUB_SHELF_NAME_PATTERN = "%-SH%"
DUMMY_OWNER_PATTERN = "%DUMMY%"
ROLE_OPTIONAL_NAME_REGEX = "^[NE]"
MAX_LINE_NUMBER_BYTES = 20
MAX_SERVICE_ID_BYTES = 12

EXPECTED_CIRCUIT_COLUMNS = ("epe_card", "role", "service_sla_slg", "physical_group_slg")
POSITION_TEMPLATE = "{epe_name}/{epe_card}/{epe_slot}/{epe_port}"


@dataclass(frozen=True)
class Feed:
    """A raw feed and its target tables. ``rules`` is a callable because building columns needs an active session."""

    table: Table
    master: Table
    archive: Table
    retention_days: int
    rules: Callable[[], list[Rule]]
    key_template: str | None = None
    keeps_key_spelling: bool = False
    repeats_rows: bool = False

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def key(self) -> str:
        return self.master.columns[0]

    def with_key(self, cleaned_df: DataFrame) -> DataFrame:
        """Add the master table's key column to cleaned rows, unless the feed already provides it."""
        return (
            cleaned_df.withColumn(self.key, composite_key(self.key_template))
            if self.key_template
            else cleaned_df
        )


def latest_first_order() -> list[Column]:
    return [desc("delivery_date"), desc("arrival_seq")]


def device_is_gone() -> Column:
    return ~text_in("status", LIVE_DEVICE_STATUSES)


def customer_is_gone() -> Column:
    return ~text_in("status", ["Active"])


# Keep the remarks in the rules below stable: users search the error log for this exact wording.
def circuit_rules() -> list[Rule]:
    return [
        Repair(canonicalize, ["upe_vendor"], FORMER_NOKIA_NAMES, "NOKIA"),
        Repair(blank_to_null, EXPECTED_CIRCUIT_COLUMNS),
        Check(col("red_group_id") == "", "Empty red_group_id", reason="empty_service"),
        Check(~is_integer_text("epe_port"), "epe_port is not an integer"),
        Check(
            ~text_in("role", CIRCUIT_ROLES),
            "Role is not in format PRIMARY/SECONDARY/ACTIVE/PASSIVE",
            reason="role",
        ),
        Check(
            isnull("role") & ~matches_pattern("upe_name", ROLE_OPTIONAL_NAME_REGEX),
            "Need to be updated for role",
        ),
        *[
            Check(isnull(name), f"Missing {name} information")
            for name in EXPECTED_CIRCUIT_COLUMNS
        ],
        Check(
            exceeds_byte_length("primary_no", MAX_LINE_NUMBER_BYTES),
            "primary_no length > 20 digit",
        ),
        Check(~text_in("upe_port_status", LIVE_PORT_STATUSES), reason="port_status"),
        Repair(null_invalid, ["epe_port"], INTEGER_PATTERN),
    ]


def device_rules() -> list[Rule]:
    return [
        Repair(canonicalize, ["vendor"], FORMER_NOKIA_NAMES, "NOKIA"),
        Repair(remove_text, ["ip"], "\r"),
        Repair(blank_to_null, ["epe_name", "ip"]),
        Check(col("epe_name").ilike(SUB_SHELF_NAME_PATTERN), reason="sub_shelf"),
        Check(device_is_gone(), reason="status"),
        Check(~text_in("vendor", DEVICE_VENDORS), reason="vendor"),
        Check(col("customer_id").ilike(DUMMY_OWNER_PATTERN), reason="dummy"),
    ]


def accepted_device_audits() -> list[Rule]:
    """Return the device audits. They run after duplicated names are dropped, which a row-level rule cannot do."""
    return [Check(isnull(name), f"{name} is empty") for name in ("epe_name", "ip")]


def core_rules() -> list[Rule]:
    position_columns = ["ne_shelf", "ne_slot", "ne_port"]
    return [
        *[
            Check(~is_integer_text(name), f"{name} is not an integer")
            for name in position_columns
        ],
        *[
            Check(col(name).isin(*PORT_PLACEHOLDERS), f"{name} is empty or ?")
            for name in position_columns
        ],
        Check(col("ne_port").isin(*PORT_PLACEHOLDERS), reason="placeholder_port"),
        Repair(null_invalid, ["ne_shelf", "ne_slot"], INTEGER_PATTERN),
        # Keep a non-integer port and null out the shelf instead, to match how existing master keys are built.
        Repair(null_where, ["ne_shelf"], ~is_integer_text("ne_port")),
    ]


def customer_rules() -> list[Rule]:
    service_id_too_long = exceeds_byte_length("service_id", MAX_SERVICE_ID_BYTES)
    return [
        # These three checks audit the raw values, so they must run before any repair or rejection.
        Check(isnull("billing_account_no"), "Empty billing_account_no"),
        Check(isnull("customer_account"), "Empty customer_account"),
        Check(
            ~text_in("status", CUSTOMER_STATUSES), "Status is not Active or Inactive"
        ),
        Repair(blank_to_null, ["service_id", "commercial_slg", "customer_account"]),
        Repair(
            sentinel_to_null, ["billing_account_no"], ["", *BILLING_ACCOUNT_SENTINELS]
        ),
        Check(isnull("service_id"), "Empty service_id", reason="empty_service"),
        Check(isnull("commercial_slg"), "Empty commercial_slg"),
        Check(
            customer_is_gone() | service_id_too_long,
            "INACTIVE status and length(service_id) > 12",
        ),
        Check(customer_is_gone(), reason="not_active"),
        Check(service_id_too_long, reason="long_service"),
    ]


CIRCUITS = Feed(
    tables.CIRCUIT_FEED,
    tables.CIRCUIT_MASTER,
    tables.CIRCUIT_ARCHIVE,
    retention_days=60,
    rules=circuit_rules,
    key_template="{red_group_id}_{epe_name}/{epe_card}/{epe_slot}/{epe_port}/{primary_no}_{role}",
    keeps_key_spelling=True,
)
DEVICES = Feed(
    tables.DEVICE_FEED,
    tables.DEVICE_MASTER,
    tables.DEVICE_ARCHIVE,
    retention_days=7,
    rules=device_rules,
)
CORES = Feed(
    tables.CORE_FEED,
    tables.CORE_MASTER,
    tables.CORE_ARCHIVE,
    retention_days=28,
    rules=core_rules,
    key_template="{ne_id}_{ne_shelf}/{ne_slot}/{ne_port}_{core_no}",
    repeats_rows=True,
)
CUSTOMERS = Feed(
    tables.CUSTOMER_FEED,
    tables.CUSTOMER_MASTER,
    tables.CUSTOMER_ARCHIVE,
    retention_days=7,
    rules=customer_rules,
    key_template="{service_id}_{billing_account_no}_{installation_date}",
)

FEEDS = (CIRCUITS, DEVICES, CORES, CUSTOMERS)
