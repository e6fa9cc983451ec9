"""SQL equivalents of the feed data quality queries."""

from portledger.queries import common_sql as sql
from portledger.tables import (
    CIRCUIT_FEED,
    CIRCUIT_MASTER,
    CORE_FEED,
    CORE_MASTER,
    CUSTOMER_FEED,
    CUSTOMER_MASTER,
    DEVICE_FEED,
    Table,
)


def _flag_duplicates(validated_sql: str, key: str) -> str:
    return f"""(SELECT arrival_seq, delivery_date, coalesce(reason, if(place > 1, 'duplicate', NULL)) AS reason,
        if(reason IS NULL AND place > 1, first_seq, NULL) AS kept_seq
    FROM (SELECT *, row_number() OVER same AS place, min(arrival_seq) OVER same AS first_seq FROM {validated_sql}
        WINDOW same AS (PARTITION BY reason, lower({key}) ORDER BY arrival_seq)))"""


_VALIDATED_CORES_WITH_DEVICE_CHECK = f"""(SELECT * REPLACE (coalesce(reason,
    if(lower(ne_id) IN (SELECT lower(epe_name) FROM epe_main), NULL, 'unknown_device')) AS reason)
    FROM {sql.VALIDATED_CORES})"""
_OUTCOMES = {
    "upe_staging": _flag_duplicates(sql.validated_circuits(), "red_id"),
    "flash_staging": _flag_duplicates(_VALIDATED_CORES_WITH_DEVICE_CHECK, "flash_id"),
    "customer_profile_daily": _flag_duplicates(
        sql.VALIDATED_CUSTOMERS, "customer_ref_id"
    ),
    "epe_staging": f"""(SELECT arrival_seq, delivery_date,
        coalesce(reason, if(count(epe_name) OVER (PARTITION BY reason, lower(epe_name)) > 1, 'ambiguous', NULL))
            AS reason
        FROM {sql.VALIDATED_DEVICES})""",
}
_REJECTED_ROWS_TEMPLATE = (
    "SELECT arrival_seq, reason, kept_seq FROM {} WHERE reason IS NOT NULL"
)

QUARANTINE_CIRCUITS = _REJECTED_ROWS_TEMPLATE.format(_OUTCOMES["upe_staging"])
QUARANTINE_CORES = _REJECTED_ROWS_TEMPLATE.format(_OUTCOMES["flash_staging"])
QUARANTINE_CUSTOMERS = _REJECTED_ROWS_TEMPLATE.format(
    _OUTCOMES["customer_profile_daily"]
)
QUARANTINE_DEVICES = f"""
SELECT arrival_seq, epe_name, reason FROM {_OUTCOMES["epe_staging"]} JOIN epe_staging USING (arrival_seq)
WHERE reason IS NOT NULL"""

FEED_ROW_ACCOUNTING = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, delivery_date, coalesce(reason, 'loaded') AS outcome, count(*) AS feed_rows
    FROM {outcomes_sql} GROUP BY ALL"""
    for table_name, outcomes_sql in _OUTCOMES.items()
)


def _select_conflicting_duplicates(
    table_name: str, master: Table, accepted_sql: str
) -> str:
    key, *value_columns = master.text_columns
    diff_exprs = [
        f"if(lower(d.{c}) IS DISTINCT FROM lower(k.{c}), '{c}', NULL)"
        for c in sorted(value_columns)
    ]
    return f"""SELECT '{table_name}' AS table_name, d.arrival_seq, k.arrival_seq AS kept_seq,
        concat_ws(',', {", ".join(diff_exprs)}) AS differing_columns,
        coalesce(d.updated > k.updated, false) AS is_newer
    FROM {accepted_sql} d
    JOIN (FROM {accepted_sql} QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY lower({key}), delivery_date)) k
        ON lower(d.{key}) = lower(k.{key}) AND d.delivery_date = k.delivery_date
    WHERE differing_columns <> ''"""


CONFLICTING_DUPLICATES = f"""
{_select_conflicting_duplicates("upe_staging", CIRCUIT_MASTER, sql.accepted_circuits())}
UNION {_select_conflicting_duplicates("flash_staging", CORE_MASTER, sql.accepted_cores())}
UNION {_select_conflicting_duplicates("customer_profile_daily", CUSTOMER_MASTER, sql.accepted_customers())}"""

_REPAIRS = (
    (
        "upe_staging",
        sql.validated_circuits(),
        "upe_vendor epe_card role service_sla_slg physical_group_slg epe_port",
    ),
    ("epe_staging", sql.VALIDATED_DEVICES, "vendor ip epe_name"),
    ("flash_staging", sql.VALIDATED_CORES, "ne_shelf ne_slot"),
    (
        "customer_profile_daily",
        sql.VALIDATED_CUSTOMERS,
        "service_id commercial_slg customer_account billing_account_no",
    ),
)
REPAIR_TRAIL = " UNION ".join(
    f"""SELECT '{table_name}' AS table_name, arrival_seq, '{column}' AS column_name, sent.{column} AS old_value,
        clean.{column} AS new_value
    FROM {table_name} sent JOIN {validated_sql} clean USING (arrival_seq) WHERE old_value IS DISTINCT FROM new_value"""
    for table_name, validated_sql, columns in _REPAIRS
    for column in columns.split()
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(m.{column} IS DISTINCT FROM w.{column}, '{column}', NULL)"
    for column in sorted(CIRCUIT_MASTER.columns[1:])
)
UPSERT_CHANGE_SET = f"""
SELECT coalesce(m.red_id, w.red_id) AS red_id,
    CASE WHEN m.red_id IS NULL THEN 'inserted' WHEN w.red_id IS NULL THEN 'not_sent'
        WHEN coalesce({_CHANGED_COLUMN_EXPRS}) IS NULL THEN 'unchanged' ELSE 'updated' END AS action,
    if(action = 'updated', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), '') AS changed_columns
FROM upe_main m FULL JOIN (
    FROM {sql.accepted_circuits()} QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY lower(red_id))
) w ON lower(m.red_id) = lower(w.red_id)"""

PROFILE_FEED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
        coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS blank_rows,
        coalesce(sum(n) FILTER ({sql.is_integer("value")}), 0)::BIGINT AS integer_rows,
        count(value) AS distinct_values, max(strlen(value)) AS max_bytes,
        first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
        coalesce(max(n) FILTER (value <> ''), 0) AS top_rows
    FROM (SELECT "{column}" AS value, count(*) AS n FROM {table.name} GROUP BY 1)"""
    for table in (CIRCUIT_FEED, DEVICE_FEED, CORE_FEED, CUSTOMER_FEED)
    for column in table.text_columns
)

DELIVERY_DRIFT = """
WITH cells AS (
    FROM upe_staging UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        bandwidth, upe_vendor, upe_port_status, role, product, service_sla_slg, physical_group_slg))),
steps AS (
    SELECT delivery_date, lag(delivery_date) OVER by_date AS previous_date,
        count(*) AS size, lag(count(*)) OVER by_date AS previous_size
    FROM upe_staging GROUP BY 1 WINDOW by_date AS (ORDER BY delivery_date) QUALIFY previous_date IS NOT NULL)
SELECT column_name, delivery_date, previous_date, sum(gap) / (2 * size * previous_size) AS distance
FROM (SELECT column_name, s.*, abs(sum(if(c.delivery_date = s.delivery_date, previous_size, -size))) AS gap
    FROM steps s JOIN cells c ON c.delivery_date IN (s.delivery_date, previous_date)
    GROUP BY 1, 2, 3, 4, 5, lower(value))
GROUP BY 1, 2, 3, size, previous_size"""

ERROR_RATE_SPIKES = f"""
SELECT table_name, remarks, batch AS delivery_date, occurrences, feed_rows, occurrences / feed_rows AS rate,
    sum(occurrences) OVER earlier / sum(feed_rows) OVER earlier AS usual_rate,
    coalesce(occurrences * sum(feed_rows) OVER earlier > 2 * feed_rows * sum(occurrences) OVER earlier, false) AS spike
FROM (FROM {sql.circuit_audits(sql.DAILY)} UNION ALL FROM {sql.core_audits(sql.DAILY)}
    UNION ALL FROM {sql.customer_audits(sql.DAILY)})
WINDOW earlier AS (
    PARTITION BY table_name, remarks ORDER BY batch
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
