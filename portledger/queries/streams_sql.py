"""SQL equivalents of the streaming jobs' final results."""

from portledger.queries import common_sql as sql
from portledger.queries.common_sql import DAILY
from portledger.queries.cycles_sql import BACKFILL_ERROR_LOG, RUN_DATES
from portledger.tables import ERROR_LOG

DRAIN_UPE_FEED = f"FROM {sql.circuit_master(DAILY)}"
DRAIN_EPE_FEED = f"FROM {sql.device_master(DAILY)}"
DRAIN_FLASH_FEED = f"FROM {sql.core_master(DAILY)}"
DRAIN_CUSTOMER_PROFILE_FEED = f"FROM {sql.customer_master(DAILY)}"
DRAIN_FEED = f"FROM {sql.core_master(DAILY, after_devices=True)}"
DRAIN_ALL_FEEDS = sql.serialize_tables(
    sql.masters_and_archives(DAILY, f"(SELECT max(run_date) FROM {RUN_DATES})")
    | {ERROR_LOG: f"({BACKFILL_ERROR_LOG})"}
)

STREAM_REPORT_UPKEEP = "FROM " + sql.live_report(
    sql.circuit_master(DAILY),
    sql.device_master(DAILY),
    sql.core_master(DAILY, after_devices=True),
    sql.customer_master(DAILY),
)

STREAM_PARK_EARLY_CORES = f"""
SELECT DISTINCT arrival_seq, ne_id, delivery_date AS parked_on, released_on
FROM flash_staging
LEFT JOIN (SELECT lower(epe_name) AS device, min(batch) AS released_on FROM {sql.accepted_devices(DAILY)} GROUP BY 1)
    ON device = lower(ne_id)
WHERE ne_id <> '' AND (released_on IS NULL OR released_on > delivery_date)
    AND NOT EXISTS (FROM epe_main WHERE lower(epe_name) = lower(ne_id))"""

STREAM_CIRCUIT_MOVES = """
SELECT arrival_seq, delivery_date, line,
    lag(new_position) OVER (PARTITION BY line ORDER BY delivery_date, arrival_seq) AS old_position, new_position
FROM (SELECT arrival_seq, delivery_date, lower(primary_no) AS line,
        lower(concat_ws('/', epe_name, epe_card, epe_slot, epe_port)) AS new_position
    FROM upe_staging WHERE '' NOT IN (primary_no, epe_name, epe_card, epe_slot, epe_port))
QUALIFY old_position <> new_position"""

STREAM_CORE_QUALITY_HOURLY = f"""
SELECT date_trunc('hour', updated) AS hour_start, count(*) AS feed_rows,
    count(*) FILTER (NOT {sql.is_integer("ne_shelf")}) AS bad_shelf,
    count(*) FILTER (NOT {sql.is_integer("ne_slot")}) AS bad_slot,
    count(*) FILTER (NOT {sql.is_integer("ne_port")}) AS bad_port
FROM (SELECT DISTINCT * FROM flash_staging) WHERE updated >= delivery_date - 28 GROUP BY 1"""

STREAM_CIRCUIT_CORE_MATCH = f"""
SELECT c.arrival_seq, count(DISTINCT k.arrival_seq) AS core_rows, min(k.delivery_date) AS first_core_date
FROM upe_staging c LEFT JOIN (FROM flash_staging WHERE '' NOT IN (ne_id, ne_shelf, ne_slot, ne_port)) k
    ON {sql.PORT_JOIN_CONDITION} AND k.delivery_date BETWEEN c.delivery_date - 2 AND c.delivery_date + 2
GROUP BY 1"""
