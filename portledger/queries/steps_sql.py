"""SQL equivalents of the individual step queries."""

from portledger.queries import common_sql as sql
from portledger.queries.loads_sql import LOAD_UPE_HISTORY

_DEVICE_COLUMNS = """vendor AS epe_vendor, model_eq AS epe_model, serial AS epe_serial, ip AS epe_ip,
    status AS epe_status, exc AS exc_abb"""

ARCHIVE_FEED = f"SELECT updated::DATE AS day, count(*) AS archived_rows FROM ({LOAD_UPE_HISTORY}) GROUP BY 1"
APPLY_RETENTION = (
    "FROM upe_staging_hist WHERE (updated < TIMESTAMP '2023-12-02') IS NOT TRUE"
)
UPSERT = f"FROM {sql.customer_master()}"
FULL_REFRESH = f"""
SELECT * REPLACE ({sql.canonical_vendor("vendor")} AS vendor, nullif(epe_name, '') AS epe_name,
    nullif(replace(ip, chr(13), ''), '') AS ip) FROM epe_main"""
APPEND_ERROR_LOG = f"""
SELECT {sql.LAST_RUN_DATE} AS run_date, *
FROM (FROM {sql.error_log_entries(sql.core_audits())} UNION ALL FROM {sql.error_log_entries(sql.customer_audits())})"""

PROJECT = f"SELECT epe_name, {_DEVICE_COLUMNS} FROM epe_main"
BLANK_TO_NULL = f"""
SELECT arrival_seq, epe_card, role, service_sla_slg, physical_group_slg FROM {sql.validated_circuits()}"""
SENTINEL_TO_NULL = """
SELECT arrival_seq, nullif(billing_account_no, '0') AS billing_account_no FROM customer_profile_daily"""
CANONICALIZE = f"SELECT arrival_seq, {sql.canonical_vendor('upe_vendor')} AS upe_vendor FROM upe_staging"
NULL_INVALID = f"""
SELECT arrival_seq, if({sql.is_integer("ne_shelf")}, ne_shelf, NULL) AS ne_shelf,
    if({sql.is_integer("ne_slot")}, ne_slot, NULL) AS ne_slot FROM flash_staging"""
UPDATE_WHERE = f"""
SELECT arrival_seq, if(NOT {sql.is_integer("ne_port")}, NULL, ne_shelf) AS ne_shelf, ne_port FROM flash_staging"""
DELETE_WHERE = (
    "FROM customer_profile_daily WHERE status IS NULL OR lower(status) = 'active'"
)
KEEP_ALLOWED = """
FROM upe_staging WHERE upe_port_status IS NULL OR lower(upe_port_status) IN ('activated', 'available', 'in service')"""
DROP_LIKE = (
    "FROM epe_staging WHERE epe_name IS NULL OR NOT contains(lower(epe_name), '-sh')"
)
DROP_PLACEHOLDERS = (
    "FROM flash_staging WHERE ne_port IS NULL OR ne_port NOT IN ('', '?')"
)
FILL_DEFAULTS = f"""
SELECT red_id, if(remark_code = '', '0', '1') AS faulty, remark_code
FROM (SELECT red_id, 'any' AS ip, {sql.FAULT_CODE} AS remark_code FROM upe_main)"""

KEEP_REFERENCED = (
    "FROM flash_staging WHERE lower(ne_id) IN (SELECT lower(epe_name) FROM epe_main)"
)
DROP_REFERENCED = "FROM epe_main d WHERE NOT EXISTS (FROM upe_main c WHERE lower(c.epe_name) = lower(d.epe_name))"
JOIN_REQUIRED = f"""
SELECT red_id, c.epe_name, {_DEVICE_COLUMNS} FROM upe_main c JOIN epe_main d ON lower(c.epe_name) = lower(d.epe_name)"""
JOIN_AGGREGATED = f"SELECT red_id, cable_name, core_no FROM upe_main c LEFT JOIN {sql.cabling_by_port()} ON {sql.PORT_JOIN_CONDITION}"
JOIN_ONE_PER_KEY = f"""
SELECT red_id, customer_ref_id, customer_account, commercial_slg
FROM upe_main LEFT JOIN {sql.preferred_profiles()} ON lower(red_group_id) = lower(service_id)"""
JOIN_DIMENSION = """
SELECT epe_name, d.exc, zone_code, wilayah_code, region_code
FROM epe_main d LEFT JOIN inv_detail g ON lower(d.exc) = lower(g.exc)"""

COUNT_VIOLATIONS = f"SELECT batch AS delivery_date, remarks, occurrences, feed_rows FROM {sql.core_audits(sql.DAILY)}"
REJECT_AND_COUNT = f"""
SELECT remarks, occurrences FROM {sql.customer_audits()}
UNION ALL SELECT 'kept', count(*) FROM {sql.accepted_customers()}"""
AUDIT_REPORT = f"""
SELECT batch AS delivery_date, table_name, remarks, occurrences FROM {sql.circuit_audits(sql.DAILY)}
WHERE occurrences > 0"""
DROP_AMBIGUOUS = "FROM epe_staging QUALIFY count(epe_name) OVER (PARTITION BY delivery_date, lower(epe_name)) < 2"
ONE_PER_KEY = """
FROM flash_staging QUALIFY row_number() OVER (
    PARTITION BY lower(ne_id), lower(ne_shelf), lower(ne_slot), lower(ne_port), lower(core_no)
    ORDER BY arrival_seq) = 1"""
CONCAT_DISTINCT = f"FROM {sql.cabling_by_port()}"

COMPOSITE_KEY = f"SELECT arrival_seq, {sql.CIRCUIT_KEY} AS red_id FROM upe_staging"
STRIP_TEXT = "SELECT arrival_seq, replace(ip, chr(13), '') AS ip FROM epe_staging"
LONGER_THAN = "SELECT arrival_seq, service_id, strlen(service_id) > 12 AS too_long FROM customer_profile_daily"
IS_INTEGER_TEXT = f"""
SELECT arrival_seq, {sql.is_integer("ne_shelf")} AS ne_shelf_is_integer,
    {sql.is_integer("ne_slot")} AS ne_slot_is_integer, {sql.is_integer("ne_port")} AS ne_port_is_integer
FROM flash_staging"""
MATCHES_PATTERN = "SELECT arrival_seq, upe_name, lower(upe_name)[1] IN ('n', 'e') AS role_optional FROM upe_staging"
RETENTION_CUTOFF = """
SELECT arrival_seq, (delivery_date - 28)::TIMESTAMP AS cutoff, updated < cutoff AS expired FROM flash_staging"""
LENIENT_NUMBER = (
    f"SELECT arrival_seq, epe_card, {sql.CARD_NUMBER} AS card_number FROM upe_staging"
)
TEXT_IN = """
SELECT arrival_seq, role, lower(role) IN ('primary', 'secondary', 'active', 'passive') AS known_role FROM upe_staging"""
