"""Individual load and report steps, each run in isolation on a full table to demonstrate its behavior."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, when

from portledger.functions import dates, numbers, text
from portledger.operators import cleaning, dedup, joins, merge, rules
from portledger.operators.classify import fault_code
from portledger.plans import feeds, loads, report
from portledger.plans.faults import CODE_PREFIX, port_faults
from portledger.plans.feeds import CIRCUITS, CORES, CUSTOMERS, DEVICES
from portledger.queries.common import RUN_DATE, create_warehouse, load_single_batch
from portledger.sources.parquet import read_table, read_tables
from portledger.tables import (
    CIRCUIT_ARCHIVE,
    CIRCUIT_FEED,
    CIRCUIT_MASTER,
    CORE_FEED,
    CORE_MASTER,
    CORE_PORT_KEY,
    CUSTOMER_FEED,
    CUSTOMER_MASTER,
    DEVICE_FEED,
    DEVICE_MASTER,
    ERROR_LOG,
    GEOGRAPHY,
)

_CORE_POSITION_COLUMNS = CORE_PORT_KEY[1:]


def archive_feed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the raw feed to the circuit archive, purge expired days, and return the row count per day."""
    warehouse = create_warehouse(spark, data_dir, CIRCUIT_ARCHIVE)
    with warehouse.step() as transaction:
        loads.archive_feed(
            transaction, CIRCUITS, read_table(spark, data_dir, CIRCUIT_FEED), run_date
        )
    by_day = warehouse.read(CIRCUIT_ARCHIVE).groupBy(
        col("updated").cast("date").alias("day")
    )
    return by_day.agg(count("*").alias("archived_rows"))


def apply_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the circuit archive rows that have not expired as of the run date."""
    archive = read_table(spark, data_dir, CIRCUIT_ARCHIVE)
    return cleaning.apply_retention(
        archive, "updated", CIRCUITS.retention_days, lit(run_date)
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deduplicated, accepted feed rows into the customer master without persisting the result."""
    accepted_df = load_single_batch(spark, data_dir, CUSTOMERS).accepted(CUSTOMERS)
    return merge.upsert(
        read_table(spark, data_dir, CUSTOMER_MASTER),
        accepted_df,
        CUSTOMERS.key,
        ["arrival_seq"],
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current repair rules to the stored device master, overwrite it, and return the result."""
    warehouse = create_warehouse(spark, data_dir, DEVICE_MASTER)
    return warehouse.full_refresh(
        DEVICE_MASTER,
        rules.apply_repairs(warehouse.read(DEVICE_MASTER), DEVICES.rules()),
    )


def append_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the core audit results and then the customer audit results to the error log, and return the log."""
    warehouse = create_warehouse(spark, data_dir)
    for feed in (CORES, CUSTOMERS):
        with warehouse.step() as transaction:
            loads.append_error_log(
                transaction, load_single_batch(spark, data_dir, feed).errors(feed)
            )
    return warehouse.read(ERROR_LOG)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the device master columns used by the report and rename them to match its schema."""
    return cleaning.select_and_rename(
        read_table(spark, data_dir, DEVICE_MASTER),
        report.DEVICE_JOIN_KEYS | report.DEVICE_COLUMNS,
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the circuit feed's audited columns."""
    columns = feeds.EXPECTED_CIRCUIT_COLUMNS
    return cleaning.blank_to_null(
        read_table(spark, data_dir, CIRCUIT_FEED), columns
    ).select("arrival_seq", *columns)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel billing account numbers with null in the customer feed."""
    accounts = read_table(spark, data_dir, CUSTOMER_FEED).select(
        "arrival_seq", "billing_account_no"
    )
    return cleaning.sentinel_to_null(
        accounts, ["billing_account_no"], feeds.BILLING_ACCOUNT_SENTINELS
    )


def canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy vendor names in the circuit feed to their canonical name."""
    vendors = read_table(spark, data_dir, CIRCUIT_FEED).select(
        "arrival_seq", "upe_vendor"
    )
    return cleaning.canonicalize(
        vendors, ["upe_vendor"], feeds.FORMER_NOKIA_NAMES, "NOKIA"
    )


def null_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace non-integer shelf and slot values with null in the core feed."""
    cores = read_table(spark, data_dir, CORE_FEED).select(
        "arrival_seq", "ne_shelf", "ne_slot"
    )
    return cleaning.null_invalid(cores, ["ne_shelf", "ne_slot"], text.INTEGER_PATTERN)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core feed's shelves and ports, with the shelf nulled where the port is not an integer."""
    cores = read_table(spark, data_dir, CORE_FEED).select(
        "arrival_seq", "ne_shelf", "ne_port"
    )
    return cleaning.update_where(
        cores, ~text.is_integer_text("ne_port"), {"ne_shelf": None}
    )


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop inactive customers from the customer feed. Rows with a null status are kept."""
    return cleaning.delete_where(
        read_table(spark, data_dir, CUSTOMER_FEED), feeds.customer_is_gone()
    )


def keep_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the circuit feed to rows whose port status is live or null."""
    return cleaning.keep_allowed(
        read_table(spark, data_dir, CIRCUIT_FEED),
        "upe_port_status",
        feeds.LIVE_PORT_STATUSES,
    )


def drop_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sub-shelves from the device feed."""
    return cleaning.drop_like(
        read_table(spark, data_dir, DEVICE_FEED),
        "epe_name",
        feeds.SUB_SHELF_NAME_PATTERN,
    )


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop core feed rows whose port is a placeholder value."""
    return cleaning.drop_placeholders(
        read_table(spark, data_dir, CORE_FEED), ["ne_port"], feeds.PORT_PLACEHOLDERS
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master circuit's own port fault, filling in the report's defaults where there is no fault."""
    code = fault_code(port_faults())
    faults_df = read_table(spark, data_dir, CIRCUIT_MASTER).select(
        "red_id",
        when(code.isNotNull(), "1").alias("faulty"),
        concat(lit(CODE_PREFIX), code).alias("remark_code"),
    )
    return cleaning.fill_defaults(faults_df, {"faulty": "0", "remark_code": ""})


def keep_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw core rows whose device exists in the device master."""
    return joins.keep_referenced(
        *read_tables(spark, data_dir, CORE_FEED, DEVICE_MASTER), {"ne_id": "epe_name"}
    )


def drop_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master devices that no circuit references."""
    return joins.drop_referenced(
        *read_tables(spark, data_dir, DEVICE_MASTER, CIRCUIT_MASTER), ["epe_name"]
    )


def join_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join master circuits to their devices, adding the report's device columns."""
    circuits = read_table(spark, data_dir, CIRCUIT_MASTER).select("red_id", "epe_name")
    return joins.join_required(
        circuits, project(spark, data_dir), report.DEVICE_JOIN_KEYS
    )


def join_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each master circuit to the aggregated lists of cables and cores on its port."""
    circuits, cores = read_tables(spark, data_dir, CIRCUIT_MASTER, CORE_MASTER)
    joined_df = joins.join_aggregated(
        circuits, cores, report.PORT_JOIN_KEYS, report.CABLING_COLUMNS
    )
    return joined_df.select("red_id", *report.CABLING_COLUMNS)


def join_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each master circuit to the report's preferred customer profile for its service."""
    circuits, customers = read_tables(spark, data_dir, CIRCUIT_MASTER, CUSTOMER_MASTER)
    joined_df = joins.join_first_match(
        circuits, customers, report.SERVICE_JOIN_KEYS, report.profile_order()
    )
    return joined_df.select("red_id", "customer_ref_id", *report.CUSTOMER_COLUMNS)


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each master device to its zone, territory and region. Duplicate exchanges in the geography fan out rows."""
    devices, geography = read_tables(spark, data_dir, DEVICE_MASTER, GEOGRAPHY)
    return joins.join_dimension(devices.select("epe_name", "exc"), geography, ["exc"])


def count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each core audit per delivery, including zero counts."""
    return rules.count_violations(
        read_table(spark, data_dir, CORE_FEED), CORES.rules(), ["delivery_date"]
    )


def reject_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each customer audit, plus a 'kept' count of the rows that no rule rejects."""
    accepted_df, counts_df = rules.reject_and_count(
        read_table(spark, data_dir, CUSTOMER_FEED), CUSTOMERS.rules()
    )
    return counts_df.select("remarks", "occurrences").union(
        accepted_df.agg(lit("kept"), count("*"))
    )


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit log entries for each circuit delivery."""
    counts_df = rules.count_violations(
        read_table(spark, data_dir, CIRCUIT_FEED), CIRCUITS.rules(), ["delivery_date"]
    )
    return rules.build_audit_log_entries(counts_df, CIRCUITS.name, ["delivery_date"])


def drop_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all raw device rows whose name is duplicated within the same delivery."""
    return joins.drop_ambiguous_keys(
        read_table(spark, data_dir, DEVICE_FEED), ["delivery_date", "epe_name"]
    )


def one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw core feed by device port and core number, keeping the first row to arrive."""
    return dedup.one_per_key(
        read_table(spark, data_dir, CORE_FEED),
        [*CORE_PORT_KEY, "core_no"],
        ["arrival_seq"],
    )


def concat_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the core master to one row per device port, listing its distinct cables and cores."""
    ports = dedup.concat_distinct(
        read_table(spark, data_dir, CORE_MASTER), CORE_PORT_KEY, report.CABLING_COLUMNS
    )
    return ports.withColumnRenamed("row_count", "core_rows")


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the composite master key for each raw circuit row, before any repairs are applied."""
    key = text.composite_key(CIRCUITS.key_template).alias("red_id")
    return read_table(spark, data_dir, CIRCUIT_FEED).select("arrival_seq", key)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove carriage returns from the device feed's IP addresses."""
    return read_table(spark, data_dir, DEVICE_FEED).select(
        "arrival_seq", text.remove_substring("ip", "\r").alias("ip")
    )


def longer_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag service IDs in the customer feed that exceed the maximum byte length."""
    too_long = text.exceeds_byte_length("service_id", feeds.MAX_SERVICE_ID_BYTES).alias(
        "too_long"
    )
    return read_table(spark, data_dir, CUSTOMER_FEED).select(
        "arrival_seq", "service_id", too_long
    )


def is_integer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each shelf, slot and port in the core feed is an integer."""
    checks = [
        text.is_integer_text(column).alias(f"{column}_is_integer")
        for column in _CORE_POSITION_COLUMNS
    ]
    return read_table(spark, data_dir, CORE_FEED).select("arrival_seq", *checks)


def matches_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag circuit feed rows whose UPE name matches the pattern that makes the role optional."""
    role_optional = text.matches_pattern(
        "upe_name", feeds.ROLE_OPTIONAL_NAME_REGEX
    ).alias("role_optional")
    return read_table(spark, data_dir, CIRCUIT_FEED).select(
        "arrival_seq", "upe_name", role_optional
    )


def retention_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw core row's archive retention cutoff as of its delivery date, and whether the row has expired."""
    cutoff = dates.retention_cutoff("delivery_date", CORES.retention_days)
    cores = read_table(spark, data_dir, CORE_FEED)
    return cores.select(
        "arrival_seq",
        cutoff.alias("cutoff"),
        (col("updated") < cutoff).alias("expired"),
    )


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the leading number of each card value in the circuit feed."""
    card_number = numbers.lenient_number("epe_card").alias("card_number")
    return read_table(spark, data_dir, CIRCUIT_FEED).select(
        "arrival_seq", "epe_card", card_number
    )


def text_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each role in the circuit feed is a known role. The result is null if the role is null."""
    is_known_role = text.text_in("role", feeds.CIRCUIT_ROLES).alias("known_role")
    return read_table(spark, data_dir, CIRCUIT_FEED).select(
        "arrival_seq", "role", is_known_role
    )
