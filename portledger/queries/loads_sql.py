"""SQL equivalents of the feed load queries."""

from portledger.queries import common_sql as sql

LOAD_UPE_MAIN = f"FROM {sql.circuit_master()}"
LOAD_UPE_ERRORS = f"FROM {sql.error_log_entries(sql.circuit_audits())}"
LOAD_UPE_HISTORY = f"FROM {sql.retained_archive_rows('(FROM upe_staging UNION ALL BY NAME FROM upe_staging_hist)', 60)}"

LOAD_EPE_MAIN = f"FROM {sql.device_master()}"
LOAD_EPE_ERRORS = f"FROM {sql.error_log_entries(sql.device_audits(sql.accepted_devices(), 'upe_main'))}"
LOAD_EPE_HISTORY = f"FROM {sql.retained_archive_rows('epe_staging', 7)}"

LOAD_FLASH_MAIN = f"FROM {sql.core_master()}"
LOAD_FLASH_ERRORS = f"FROM {sql.error_log_entries(sql.core_audits())}"
LOAD_FLASH_HISTORY = f"FROM {sql.retained_archive_rows('flash_staging', 28)}"

LOAD_CUSTOMER_PROFILE_MAIN = f"FROM {sql.customer_master()}"
LOAD_CUSTOMER_PROFILE_ERRORS = f"FROM {sql.error_log_entries(sql.customer_audits())}"
LOAD_CUSTOMER_PROFILE_HISTORY = (
    f"FROM {sql.retained_archive_rows('customer_profile_daily', 7)}"
)
