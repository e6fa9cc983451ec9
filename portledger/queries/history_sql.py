"""SQL equivalents of the history queries."""

from portledger.queries import common_sql as sql

_STATE_COLUMNS = (
    "epe_name",
    "epe_card",
    "epe_slot",
    "epe_port",
    "bandwidth",
    "upe_port_status",
)
_LATEST_FIRST_ORDER = "ORDER BY delivery_date DESC, arrival_seq DESC"
_PORT = f"if({sql.is_integer('epe_port')}, epe_port, '')"
_POSITION = f"lower(concat(epe_name, '/', epe_card, '/', epe_slot, '/', {_PORT}))"

CIRCUIT_VERSIONS = f"""
WITH sightings AS (
    SELECT lower(primary_no) AS line, updated AS valid_from,
        {", ".join(f"nullif(lower({name}), '') AS {name}" for name in _STATE_COLUMNS)}
    FROM (FROM upe_staging UNION ALL BY NAME FROM upe_staging_hist) WHERE updated IS NOT NULL AND primary_no <> ''),
states AS (
    SELECT *, to_json([{", ".join(_STATE_COLUMNS)}]) AS state FROM sightings
    QUALIFY row_number() OVER (PARTITION BY line, valid_from
        ORDER BY {", ".join(name + " NULLS FIRST" for name in _STATE_COLUMNS)}) = 1),
changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY line ORDER BY valid_from))
SELECT line, (row_number() OVER in_time)::INT AS version_no, valid_from, lead(valid_from) OVER in_time AS valid_to,
    {", ".join(_STATE_COLUMNS)}
FROM changes WINDOW in_time AS (PARTITION BY line ORDER BY valid_from)"""

CIRCUIT_DEVICE_AS_OF = """
SELECT c.arrival_seq, d.arrival_seq AS device_seq, d.updated AS device_updated, d.status AS device_status,
    nullif(replace(d.ip, chr(13), ''), '') AS device_ip
FROM upe_staging c
LEFT JOIN epe_staging d ON nullif(lower(c.epe_name), '') = lower(d.epe_name) AND d.updated <= c.updated
QUALIFY row_number() OVER (PARTITION BY c.arrival_seq ORDER BY d.updated DESC, d.arrival_seq DESC) = 1"""

OUT_OF_ORDER_OVERWRITES = f"""
SELECT w.arrival_seq, lower(w.customer_ref_id) AS profile_key, w.delivery_date, w.updated,
    if(row_number() OVER in_turn = 1, m.updated, lag(w.updated) OVER in_turn) AS overwritten_updated
FROM (FROM {sql.accepted_customers()}
    QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY lower(customer_ref_id), delivery_date)) w
LEFT JOIN customer_profile_main m ON lower(m.customer_ref_id) = lower(w.customer_ref_id)
WINDOW in_turn AS (PARTITION BY lower(w.customer_ref_id) ORDER BY delivery_date)
QUALIFY w.updated < overwritten_updated"""

STALE_MASTER_ROWS = " UNION ALL ".join(
    f"""SELECT '{master}' AS table_name, m.{key} AS master_key, m.status AS master_status, f.status AS feed_status,
        delivery_date
    FROM {master} m JOIN (FROM {feed} QUALIFY row_number() OVER (PARTITION BY lower({key}) {_LATEST_FIRST_ORDER}) = 1) f
        ON lower(m.{key}) = lower(f.{key})
    WHERE lower(f.status) NOT IN ({active_statuses})"""
    for master, feed, key, active_statuses in (
        (
            "epe_main",
            sql.VALIDATED_DEVICES,
            "epe_name",
            "'in service', 'pending installation'",
        ),
        (
            "customer_profile_main",
            sql.VALIDATED_CUSTOMERS,
            "customer_ref_id",
            "'active'",
        ),
    )
)

SUPERSEDED_CIRCUITS = f"""
SELECT red_id, master_position, feed_position, delivery_date
FROM (SELECT *, {_POSITION} AS master_position FROM upe_main WHERE '' NOT IN (red_group_id, primary_no)) m
JOIN (SELECT *, {_POSITION} AS feed_position FROM upe_staging
    QUALIFY row_number() OVER (PARTITION BY lower(red_group_id), lower(primary_no) {_LATEST_FIRST_ORDER}) = 1) f
    ON lower(m.red_group_id) = lower(f.red_group_id) AND lower(m.primary_no) = lower(f.primary_no)
WHERE '' NOT IN (f.epe_name, f.epe_card, f.epe_slot) AND {sql.is_integer("f.epe_port")}
    AND master_position <> feed_position"""
