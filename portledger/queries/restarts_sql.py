"""SQL for the expected results of uninterrupted runs, which the recovery drills must match."""

from portledger.queries import common_sql as sql
from portledger.queries import cycles_sql, loads_sql

_EXPECTED_TABLES_AFTER_CYCLE = {
    "upe_main": loads_sql.LOAD_UPE_MAIN,
    "epe_main": loads_sql.LOAD_EPE_MAIN,
    "flash_main": f"FROM {sql.core_master(after_devices=True)}",
    "customer_profile_main": loads_sql.LOAD_CUSTOMER_PROFILE_MAIN,
    "upe_staging_hist": loads_sql.LOAD_UPE_HISTORY,
    "epe_staging_hist": loads_sql.LOAD_EPE_HISTORY,
    "flash_staging_hist": loads_sql.LOAD_FLASH_HISTORY,
    "customer_profile_daily_hist": loads_sql.LOAD_CUSTOMER_PROFILE_HISTORY,
    "error_log": cycles_sql.DAILY_CYCLE_ERRORS,
    "epe_detail": cycles_sql.DAILY_CYCLE,
    "epe_detail_hist": "FROM range(0)",
}

DAILY_CYCLE_RESTART = " UNION ALL ".join(
    f"SELECT '{table_name}' AS stored_table, count(*) AS row_count FROM ({query})"
    for table_name, query in _EXPECTED_TABLES_AFTER_CYCLE.items()
)

DRAIN_FEED_RESTART = f"""
SELECT remarks AS item, count(*) AS stored_rows, sum(occurrences)::BIGINT AS occurrences
FROM {sql.error_log_entries(sql.core_audits(sql.DAILY))} GROUP BY 1
UNION ALL SELECT 'archive', count(*), NULL
FROM {sql.retained_archive_rows("flash_staging", 28, "(SELECT max(delivery_date) FROM flash_staging)")}"""
