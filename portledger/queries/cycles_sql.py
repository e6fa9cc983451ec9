"""SQL equivalents of the report, cycle, backfill and restore queries."""

from portledger.queries import common_sql as sql
from portledger.queries.common_sql import DAILY
from portledger.tables import CIRCUIT_MASTER, ERROR_LOG, MASTERS, REPORT, REPORT_HISTORY

RUN_DATES = """(SELECT delivery_date AS run_date FROM upe_staging UNION SELECT delivery_date FROM epe_staging
    UNION SELECT delivery_date FROM flash_staging UNION SELECT delivery_date FROM customer_profile_daily)"""
_REPORT_AFTER_CYCLE = sql.live_report(
    sql.circuit_master(),
    sql.device_master(),
    sql.core_master(after_devices=True),
    sql.customer_master(),
)
_REPORT_ON_RUN_DATE = sql.live_report(
    sql.circuit_master(DAILY, "run_date"),
    sql.device_master(DAILY, "run_date"),
    sql.core_master(DAILY, "run_date", after_devices=True),
    sql.customer_master(DAILY, "run_date"),
)
_DEVICE_AUDITS_ON_RUN_DATE = sql.device_audits(
    f"(FROM {sql.accepted_devices(DAILY)} WHERE batch = run_date)",
    sql.circuit_master(DAILY, "run_date"),
)

BUILD_EPE_DETAIL = f"FROM {sql.with_run_timestamp(sql.live_report())}"

SNAPSHOT_REPORT = f"""
SELECT 'history' AS stored_in, * FROM {sql.with_run_timestamp(sql.live_report(), sql.LAST_RUN_DATE + " - 1")}
UNION ALL SELECT 'report', * FROM {sql.with_run_timestamp(sql.live_report(devices=sql.device_master()))}"""

DAILY_CYCLE = f"FROM {sql.with_run_timestamp(_REPORT_AFTER_CYCLE)}"

DAILY_CYCLE_ERRORS = f"""
FROM {sql.error_log_entries(sql.circuit_audits())} UNION ALL FROM {sql.error_log_entries(sql.customer_audits())}
UNION ALL FROM {sql.error_log_entries(sql.device_audits(sql.accepted_devices(), sql.circuit_master()))}
UNION ALL FROM {sql.error_log_entries(sql.core_audits())}"""

BACKFILL_CYCLES = f"""
SELECT run_date, remark_code, count(*) AS report_rows, count(core_no) AS with_cores,
    count(customer_account) AS with_customer, count(zone_code) AS with_zone
FROM {RUN_DATES}, LATERAL {_REPORT_ON_RUN_DATE} GROUP BY ALL"""

BACKFILL_ERROR_LOG = f"""
SELECT batch AS run_date, table_name, remarks, occurrences FROM (
    FROM {sql.circuit_audits(DAILY)} UNION ALL FROM {sql.core_audits(DAILY)}
    UNION ALL FROM {sql.customer_audits(DAILY)}) WHERE occurrences > 0
UNION ALL FROM {RUN_DATES}, LATERAL {sql.error_log_entries(_DEVICE_AUDITS_ON_RUN_DATE)}"""

_IS_EVENING = f"(delivery_date >= {sql.LAST_RUN_DATE})"


def _build_report_and_device_log(evening: bool) -> tuple[str, str]:
    sql_by_table = sql.masters_and_archives(
        _IS_EVENING, until=sql.ALWAYS if evening else f"{sql.LAST_RUN_DATE} - 1"
    )
    devices = f"(FROM {sql.accepted_devices(_IS_EVENING)} WHERE batch = {evening})"
    run_time = f"{sql.LAST_RUN_DATE} + INTERVAL {18 if evening else 6} HOUR"
    report = sql.with_run_timestamp(
        sql.live_report(*map(sql_by_table.get, MASTERS)), run_time
    )
    return report, sql.device_audits(devices, sql_by_table[CIRCUIT_MASTER])


_REPORTS, _DEVICE_LOGS = zip(
    _build_report_and_device_log(evening=False),
    _build_report_and_device_log(evening=True),
)
_OTHER_LOGS = [
    build_audits(_IS_EVENING)
    for build_audits in (sql.circuit_audits, sql.core_audits, sql.customer_audits)
]
_COMBINED_ERROR_LOG = " UNION ALL ".join(
    f"FROM {sql.error_log_entries(audits)}" for audits in (*_DEVICE_LOGS, *_OTHER_LOGS)
)

SAME_DAY_RERUN = sql.serialize_tables(
    sql.masters_and_archives(_IS_EVENING)
    | {
        ERROR_LOG: f"({_COMBINED_ERROR_LOG})",
        REPORT_HISTORY: _REPORTS[0],
        REPORT: _REPORTS[1],
    },
    without="run_date",
)

COMPACT_REPORT_HISTORY = f"""
WITH runs AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date FROM {RUN_DATES}),
daily AS MATERIALIZED (
    SELECT struct_pack({", ".join(REPORT.columns[:-1])}) AS content, run_date, next_date, count(*) AS copies
    FROM runs, LATERAL {_REPORT_ON_RUN_DATE} GROUP BY ALL),
marked AS (
    SELECT *, lag(next_date) OVER (PARTITION BY content, copies ORDER BY run_date) IS DISTINCT FROM run_date AS starts
    FROM daily),
dated AS (
    SELECT *, max(run_date) FILTER (starts) OVER (PARTITION BY content, copies ORDER BY run_date) AS valid_from
    FROM marked)
SELECT content.*, copies, valid_from, next_date AS valid_to FROM dated
QUALIFY run_date = max(run_date) OVER (PARTITION BY content, copies, valid_from)"""

RESTORE_MASTER_FROM_HISTORY = f"""
SELECT {", ".join(CIRCUIT_MASTER.columns)}, updated FROM {sql.validated_circuits("upe_staging_hist")}
WHERE reason IS NULL AND updated < TIMESTAMP '2024-01-15'
QUALIFY row_number() OVER (PARTITION BY lower(red_id)
    ORDER BY updated DESC, {", ".join(name + " NULLS FIRST" for name in CIRCUIT_MASTER.columns)}) = 1"""
