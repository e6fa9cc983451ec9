"""Reference implementation of the load and report rules, as DuckDB SQL fragments for the other ``_sql`` modules.

The fragments are deliberately independent of the Spark code and share no rule logic with it. A table argument is a
table name or a parenthesized subquery, and fragments that return rows are parenthesized too.
"""

from portledger.tables import ARCHIVES, LIVE_REPORT, MASTERS, Table

LAST_RUN_DATE = "DATE '2024-01-31'"

CIRCUIT_KEY = "concat(red_group_id, '_', epe_name, '/', epe_card, '/', epe_slot, '/', epe_port, '/', primary_no, '_', role)"
CORE_KEY = "concat(ne_id, '_', ne_shelf, '/', ne_slot, '/', ne_port, '_', core_no)"
CUSTOMER_KEY = "concat(service_id, '_', billing_account_no, '_', installation_date)"

CARD_NUMBER = r"""CASE WHEN epe_card IS NOT NULL THEN coalesce(try_cast(regexp_extract(
    epe_card, '^[ \t\n\v\f\r]*([-+]?(\d+(\.\d+)?|\.\d+)([eE][-+]?\d+)?)', 1) AS DOUBLE), 0) END"""
FAULT_CODE = f"""coalesce('REMM-IVDB-' || CASE
    WHEN epe_card IS NULL THEN '01488' WHEN {CARD_NUMBER} > 30 THEN '01487' WHEN epe_port IS NULL THEN '01481'
    WHEN epe_slot IS NULL THEN '01480' WHEN ip IS NULL THEN '01478' END, '')"""
PORT_JOIN_CONDITION = """lower(c.epe_name) = lower(ne_id) AND lower(epe_card) = lower(ne_shelf)
    AND lower(epe_slot) = lower(ne_slot) AND lower(epe_port) = lower(ne_port)"""


def is_integer(column: str) -> str:
    return f"regexp_full_match({column}, '-?[0-9]+')"


def canonical_vendor(column: str) -> str:
    return f"CASE WHEN lower({column}) IN ('alcatel', 'alcatel-lucent', 'lucent') THEN 'NOKIA' ELSE {column} END"


def validated_circuits(feed: str = "upe_staging") -> str:
    """Return SQL for the cleaned circuit rows with their key and rejection reason, if any."""
    return f"""(SELECT *, {CIRCUIT_KEY} AS red_id, CASE
        WHEN red_group_id = '' THEN 'empty_service'
        WHEN lower(role) NOT IN ('primary', 'secondary', 'active', 'passive') THEN 'role'
        WHEN lower(upe_port_status) NOT IN ('activated', 'available', 'in service') THEN 'port_status' END AS reason
    FROM (SELECT * REPLACE (
        {canonical_vendor("upe_vendor")} AS upe_vendor, nullif(epe_card, '') AS epe_card, nullif(role, '') AS role,
        nullif(service_sla_slg, '') AS service_sla_slg, nullif(physical_group_slg, '') AS physical_group_slg,
        CASE WHEN {is_integer("epe_port")} THEN epe_port END AS epe_port) FROM {feed}))"""


VALIDATED_DEVICES = f"""(SELECT *, CASE
        WHEN contains(lower(epe_name), '-sh') THEN 'sub_shelf'
        WHEN lower(status) NOT IN ('in service', 'pending installation') THEN 'status'
        WHEN lower(vendor) NOT IN ('huawei', 'nokia') THEN 'vendor'
        WHEN contains(lower(customer_id), 'dummy') THEN 'dummy' END AS reason
    FROM (SELECT * REPLACE ({canonical_vendor("vendor")} AS vendor, nullif(epe_name, '') AS epe_name,
        nullif(replace(ip, chr(13), ''), '') AS ip) FROM epe_staging))"""

VALIDATED_CORES = f"""(SELECT *, {CORE_KEY} AS flash_id,
        CASE WHEN ne_port IN ('', '?') THEN 'placeholder_port' END AS reason
    FROM (SELECT * REPLACE (
        CASE WHEN {is_integer("ne_shelf")} AND {is_integer("ne_port")} IS NOT FALSE THEN ne_shelf END AS ne_shelf,
        CASE WHEN {is_integer("ne_slot")} THEN ne_slot END AS ne_slot) FROM flash_staging))"""

VALIDATED_CUSTOMERS = f"""(SELECT *, {CUSTOMER_KEY} AS customer_ref_id, CASE
        WHEN service_id IS NULL THEN 'empty_service'
        WHEN lower(status) <> 'active' THEN 'not_active'
        WHEN strlen(service_id) > 12 THEN 'long_service' END AS reason
    FROM (SELECT * REPLACE (
        nullif(service_id, '') AS service_id, nullif(commercial_slg, '') AS commercial_slg,
        nullif(customer_account, '') AS customer_account,
        nullif(nullif(billing_account_no, ''), '0') AS billing_account_no) FROM customer_profile_daily))"""


# Below, ``batch`` is the SQL expression that identifies a batch, and ``until`` is the last delivery date to load.
WHOLE = "0"
DAILY = "delivery_date"
ALWAYS = "DATE 'infinity'"


def _filter_valid_rows(validated: str, batch: str, until: str) -> str:
    return f"(SELECT *, {batch} AS batch FROM {validated} WHERE reason IS NULL AND delivery_date <= {until})"


def accepted_circuits(batch: str = WHOLE, until: str = ALWAYS) -> str:
    return _filter_valid_rows(validated_circuits(), batch, until)


def accepted_customers(batch: str = WHOLE, until: str = ALWAYS) -> str:
    return _filter_valid_rows(VALIDATED_CUSTOMERS, batch, until)


def accepted_devices(batch: str = WHOLE, until: str = ALWAYS) -> str:
    return f"""(SELECT * FROM {_filter_valid_rows(VALIDATED_DEVICES, batch, until)}
        QUALIFY epe_name IS NULL OR count(*) OVER (PARTITION BY batch, lower(epe_name)) = 1)"""


def accepted_cores(
    batch: str = WHOLE, until: str = ALWAYS, after_devices: bool = False
) -> str:
    return f"""(SELECT * FROM {_filter_valid_rows(VALIDATED_CORES, batch, until)} k
        WHERE lower(ne_id) IN (SELECT lower(epe_name) FROM epe_main) OR ({after_devices} AND EXISTS (
            FROM {accepted_devices(batch)} d WHERE lower(d.epe_name) = lower(k.ne_id) AND d.batch <= k.batch)))"""


def _upsert_master(
    master: str, accepted: str, key: str, feed_only_columns: str, key_expr: str = ""
) -> str:
    return f"""(SELECT * EXCLUDE (arrival_seq, delivery_date, reason, batch {feed_only_columns})
            REPLACE ({key_expr or key} AS {key})
        FROM (FROM {master} UNION ALL BY NAME FROM {accepted}) r
        QUALIFY r.{key} IS NULL
            OR row_number() OVER (PARTITION BY lower(r.{key}) ORDER BY batch DESC NULLS LAST, arrival_seq) = 1)"""


def circuit_master(batch: str = WHOLE, until: str = ALWAYS) -> str:
    original_case_key = "first(r.red_id) OVER (PARTITION BY lower(r.red_id) ORDER BY batch NULLS FIRST, arrival_seq)"
    feed_only_columns = ", updated, upe_ip, upe_card, upe_slot, upe_port, product"
    return _upsert_master(
        "upe_main",
        accepted_circuits(batch, until),
        "red_id",
        feed_only_columns,
        original_case_key,
    )


def device_master(batch: str = WHOLE, until: str = ALWAYS) -> str:
    return _upsert_master(
        "epe_main", accepted_devices(batch, until), "epe_name", ", updated"
    )


def core_master(
    batch: str = WHOLE, until: str = ALWAYS, after_devices: bool = False
) -> str:
    return _upsert_master(
        "flash_main",
        accepted_cores(batch, until, after_devices),
        "flash_id",
        ", updated",
    )


def customer_master(batch: str = WHOLE, until: str = ALWAYS) -> str:
    return _upsert_master(
        "customer_profile_main", accepted_customers(batch, until), "customer_ref_id", ""
    )


def preferred_profiles(customers: str = "customer_profile_main") -> str:
    return f"""(FROM {customers}
        QUALIFY row_number() OVER (PARTITION BY lower(service_id) ORDER BY lower(customer_ref_id)) = 1)"""


def cabling_by_port(cores: str = "flash_main") -> str:
    return f"""(SELECT lower(ne_id) AS ne_id, lower(ne_shelf) AS ne_shelf, lower(ne_slot) AS ne_slot,
        lower(ne_port) AS ne_port, count(*) AS core_rows,
        string_agg(DISTINCT cable_name, ',' ORDER BY cable_name) AS cable_name,
        string_agg(DISTINCT core_no, ',' ORDER BY core_no) AS core_no FROM {cores} GROUP BY 1, 2, 3, 4)"""


def circuits_with_fault_codes(
    circuits: str = "upe_main", devices: str = "epe_main"
) -> str:
    """Return SQL that joins circuits to devices, aliases the device columns for the report and adds the fault code."""
    return f"""(SELECT c.*, d.vendor AS epe_vendor, d.model_eq AS epe_model, d.serial AS epe_serial, d.ip AS epe_ip,
        d.status AS epe_status, d.exc AS exc_abb, {FAULT_CODE} AS remark_code
        FROM {circuits} c JOIN {devices} d ON lower(c.epe_name) = lower(d.epe_name))"""


def live_report(
    circuits: str = "upe_main",
    devices: str = "epe_main",
    cores: str = "flash_main",
    customers: str = "customer_profile_main",
) -> str:
    return f"""(SELECT {", ".join(LIVE_REPORT.columns)} FROM (
        SELECT c.*, k.cable_name, k.core_no, p.customer_account, p.commercial_slg, g.* EXCLUDE (exc),
        if(remark_code = '', '0', '1') AS faulty,
        coalesce(CASE right(remark_code, 2) WHEN '' THEN NULL WHEN '78' THEN 'IP address EPE/NPE'
            WHEN '80' THEN 'EPE/NPE slot' WHEN '81' THEN 'EPE/NPE port' ELSE 'EPE/NPE card' END
            || ' not available from source inventory', '') AS remark
        FROM {circuits_with_fault_codes(circuits, devices)} c
        LEFT JOIN inv_detail g ON lower(exc_abb) = lower(g.exc)
        LEFT JOIN {preferred_profiles(customers)} p ON lower(red_group_id) = lower(service_id)
        LEFT JOIN {cabling_by_port(cores)} k ON {PORT_JOIN_CONDITION}))"""


def with_run_timestamp(report: str, run_date: str = LAST_RUN_DATE) -> str:
    return f"(SELECT * EXCLUDE (red_id), CAST({run_date} AS TIMESTAMP) AS updated FROM {report})"


def retained_archive_rows(
    relation: str, retention_days: int, as_of: str = LAST_RUN_DATE
) -> str:
    return f"""(SELECT * EXCLUDE (arrival_seq, delivery_date) FROM {relation}
        WHERE updated IS NULL OR updated >= {as_of} - {retention_days})"""


def serialize_tables(relations_by_table: dict[Table, str], without: str = "") -> str:
    """Return SQL that unions the tables, with each row's values concatenated into a single string."""
    selects = []
    for table, relation in relations_by_table.items():
        value_exprs = [
            f"coalesce({name}::VARCHAR, '<null>')"
            for name in table.columns
            if name not in ("updated", without)
        ]
        selects.append(
            f"""SELECT '{table.name}' AS stored_table, concat_ws('|', {", ".join(value_exprs)}) AS content,
            {"updated" if "updated" in table.columns else "NULL::TIMESTAMP"} AS updated FROM {relation}"""
        )
    return " UNION ALL ".join(selects)


def masters_and_archives(
    batch: str, as_of: str = LAST_RUN_DATE, until: str = ALWAYS
) -> dict[Table, str]:
    masters = [
        circuit_master(batch, until),
        device_master(batch, until),
        core_master(batch, until, after_devices=True),
    ]
    feeds = [
        "(FROM upe_staging UNION ALL BY NAME FROM upe_staging_hist)",
        "epe_staging",
        "flash_staging",
    ]
    archives = [
        retained_archive_rows(feed, days, as_of)
        for feed, days in zip([*feeds, "customer_profile_daily"], [60, 7, 28, 7])
    ]
    return dict(
        zip([*MASTERS, *ARCHIVES], [*masters, customer_master(batch, until), *archives])
    )


def _count_audit_violations(
    table_name: str, batch: str, conditions: dict[str, str]
) -> str:
    count_queries = [
        f"""SELECT {batch} AS batch, '{table_name}' AS table_name, '{remark}' AS remarks,
        count(*) FILTER ({condition}) AS occurrences, count(*) AS feed_rows FROM {table_name} GROUP BY ALL"""
        for remark, condition in conditions.items()
    ]
    return f"({' UNION ALL '.join(count_queries)})"


def circuit_audits(batch: str = WHOLE) -> str:
    has_valid_service = "red_group_id IS DISTINCT FROM ''"
    has_valid_role = (
        "coalesce(lower(role), '') IN ('', 'primary', 'secondary', 'active', 'passive')"
    )
    passes_checks = f"{has_valid_service} AND {has_valid_role}"
    conditions = {
        "Empty red_group_id": "red_group_id = ''",
        "epe_port is not an integer": f"{has_valid_service} AND NOT {is_integer('epe_port')}",
        "Role is not in format PRIMARY/SECONDARY/ACTIVE/PASSIVE": f"{has_valid_service} AND NOT {has_valid_role}",
        "Need to be updated for role": f"{passes_checks} AND coalesce(role, '') = '' AND lower(upe_name)[1] NOT IN ('n', 'e')",
        "primary_no length > 20 digit": f"{passes_checks} AND strlen(primary_no) > 20",
    }
    for name in ("epe_card", "role", "service_sla_slg", "physical_group_slg"):
        conditions[f"Missing {name} information"] = (
            f"{passes_checks} AND coalesce({name}, '') = ''"
        )
    return _count_audit_violations("upe_staging", batch, conditions)


def core_audits(batch: str = WHOLE) -> str:
    conditions = {}
    for name in ("ne_shelf", "ne_slot", "ne_port"):
        conditions[f"{name} is not an integer"] = f"NOT {is_integer(name)}"
        conditions[f"{name} is empty or ?"] = f"{name} IN ('', '?')"
    return _count_audit_violations("flash_staging", batch, conditions)


def customer_audits(batch: str = WHOLE) -> str:
    inactive_or_id_too_long = "lower(status) <> 'active' OR strlen(service_id) > 12"
    conditions = {
        "Empty service_id": "coalesce(service_id, '') = ''",
        "Empty commercial_slg": "service_id <> '' AND coalesce(commercial_slg, '') = ''",
        "INACTIVE status and length(service_id) > 12": f"service_id <> '' AND ({inactive_or_id_too_long})",
        "Empty billing_account_no": "billing_account_no IS NULL",
        "Empty customer_account": "customer_account IS NULL",
        "Status is not Active or Inactive": "lower(status) NOT IN ('active', 'inactive')",
    }
    return _count_audit_violations("customer_profile_daily", batch, conditions)


def device_audits(accepted: str, circuits: str) -> str:
    """Return SQL for the three audit counts over one batch of accepted devices."""
    return f"""(SELECT 'epe_staging' AS table_name, * FROM (
        SELECT 'epe_name is empty' AS remarks, count(*) - count(epe_name) AS occurrences FROM {accepted}
        UNION ALL SELECT 'ip is empty', count(*) - count(ip) FROM {accepted}
        UNION ALL SELECT 'No matching epe_name', count(DISTINCT lower(epe_name)) FROM {circuits}
            WHERE lower(epe_name) NOT IN (SELECT lower(epe_name) FROM {accepted})))"""


def error_log_entries(audits: str) -> str:
    return (
        f"(SELECT table_name, remarks, occurrences FROM {audits} WHERE occurrences > 0)"
    )
