"""SQL equivalents of the reconciliation queries."""

from portledger.queries import common_sql as sql


def _normalize_port(*columns: str) -> str:
    whitespace = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    trimmed = [
        f"trim(translate(lower({column}), '０１２３４５６７８９', '0123456789'), {whitespace})"
        for column in columns
    ]
    return (
        "["
        + ", ".join(rf"regexp_replace({expr}, '^0+(\d)', '\1')" for expr in trimmed)
        + "]"
    )


RECONCILE_SERVICES = f"""
SELECT service, count(red_id) AS circuits, count(*) - count(red_id) AS profiles, commercial_slg,
    count(*) FILTER (lower(service_sla_slg) <> lower(commercial_slg)) AS mismatched_circuits,
    CASE WHEN profiles = 0 THEN 'not_billed' WHEN circuits = 0 THEN 'no_circuit'
        WHEN mismatched_circuits > 0 THEN 'level_mismatch' ELSE 'matched' END AS outcome
FROM (SELECT lower(red_group_id) AS service, red_id, service_sla_slg FROM upe_main
    UNION ALL SELECT lower(service_id), NULL, NULL FROM customer_profile_main)
LEFT JOIN {sql.preferred_profiles()} ON service = lower(service_id) WHERE service <> '' GROUP BY service, commercial_slg"""

RECONCILE_PORTS = """
SELECT lower(epe_name) AS device, lower(epe_card) AS card, lower(epe_slot) AS slot, lower(epe_port) AS port,
    count(red_id) AS circuits, count(DISTINCT lower(red_group_id)) AS services, count(*) - count(red_id) AS cores,
    CASE WHEN services > 1 THEN 'contested' WHEN circuits = 0 THEN 'no_circuit' WHEN cores = 0 THEN 'no_core'
        ELSE 'matched' END AS outcome
FROM (SELECT epe_name, epe_card, epe_slot, epe_port, red_id, red_group_id FROM upe_main
    UNION ALL SELECT ne_id, ne_shelf, ne_slot, ne_port, NULL, NULL FROM flash_main)
WHERE epe_name || epe_card || epe_slot || epe_port IS NOT NULL GROUP BY 1, 2, 3, 4"""

NEAR_MISS_PORTS = f"""
SELECT red_id, concat_ws('/', epe_name, epe_card, epe_slot, epe_port) AS position,
    min(concat_ws('/', ne_id, ne_shelf, ne_slot, ne_port)) AS cabled_as, count(*) AS cores
FROM upe_main c JOIN flash_main
    ON {_normalize_port("epe_name", "epe_card", "epe_slot", "epe_port")}
        = {_normalize_port("ne_id", "ne_shelf", "ne_slot", "ne_port")}
WHERE ne_id || ne_shelf || ne_slot || ne_port IS NOT NULL GROUP BY 1, 2 HAVING NOT bool_or({sql.PORT_JOIN_CONDITION})"""

RECONCILE_GEOGRAPHY = """
SELECT exchange, geography_rows, devices, circuits, circuits * greatest(geography_rows - 1, 0) AS extra_report_rows
FROM (SELECT *, (SELECT count(*) FROM inv_detail WHERE lower(exc) = exchange) AS geography_rows
    FROM (SELECT lower(exc) AS exchange, count(DISTINCT d.epe_name) AS devices, count(red_id) AS circuits
        FROM epe_main d LEFT JOIN upe_main c ON lower(c.epe_name) = lower(d.epe_name)
        WHERE d.epe_name IS NOT NULL GROUP BY 1))
WHERE geography_rows <> 1"""

REDUNDANCY_CHECK = f"""
WITH uses AS (
    SELECT lower(red_group_id) AS service, red_id, nullif(lower(epe_name), '') AS device,
        nullif(lower(cable_name), '') AS cable, lower(role) IN ('primary', 'active') AS works,
        lower(role) IN ('secondary', 'passive') AS waits
    FROM upe_main c LEFT JOIN flash_main ON {sql.PORT_JOIN_CONDITION} WHERE red_group_id <> '')
SELECT service, count(DISTINCT red_id) FILTER (works) AS working, count(DISTINCT red_id) FILTER (waits) AS standby,
    count(DISTINCT device) FILTER (works) + count(DISTINCT device) FILTER (waits)
        - count(DISTINCT device) FILTER (works OR waits) AS shared_devices,
    count(DISTINCT cable) FILTER (works) + count(DISTINCT cable) FILTER (waits)
        - count(DISTINCT cable) FILTER (works OR waits) AS shared_cables,
    CASE WHEN working = 0 OR standby = 0 THEN 'unprotected' WHEN shared_devices > 0 THEN 'same_device'
        WHEN shared_cables > 0 THEN 'same_cable' ELSE 'diverse' END AS verdict
FROM uses GROUP BY 1"""

CABLE_CUT_IMPACT = f"""
WITH circuits AS (
    SELECT *, nullif(lower(red_group_id), '') AS service, count(*) OVER (PARTITION BY lower(red_group_id)) AS in_all
    FROM upe_main),
rides AS (
    SELECT lower(cable_name) AS cable, service, in_all, count(DISTINCT red_id) AS riding
    FROM circuits c JOIN flash_main ON {sql.PORT_JOIN_CONDITION} WHERE cable_name <> '' GROUP BY ALL)
SELECT cable, sum(riding)::BIGINT AS circuits, count(service) AS services,
    count(service) FILTER (riding = in_all) AS services_lost, count(DISTINCT lower(customer_account)) AS customers
FROM rides LEFT JOIN {sql.preferred_profiles()} ON service = lower(service_id) GROUP BY 1"""

CABLE_CORE_USAGE = """
SELECT cable, count(DISTINCT core) AS cores, count(DISTINCT core) FILTER (status = 'used') AS used_cores,
    cores - count(DISTINCT core) FILTER (status IS DISTINCT FROM 'spare') AS spare_cores,
    count(DISTINCT core) FILTER (ports > 1) AS double_booked_cores, used_cores / cores AS used_share
FROM (SELECT lower(cable_name) AS cable, lower(core_no) AS core, lower(core_status) AS status,
        count(DISTINCT [lower(ne_shelf), lower(ne_slot), lower(ne_port)])
            FILTER (ne_shelf || ne_slot || ne_port IS NOT NULL) OVER (PARTITION BY cable, core, lower(ne_id)) AS ports
    FROM flash_main WHERE '' NOT IN (cable_name, core_no))
GROUP BY 1"""

DEVICE_BANDWIDTH_LOAD = r"""
WITH sold AS (
    SELECT epe_name, CASE WHEN regexp_full_match(lower(bandwidth), '\d{1,6}(\.\d{1,3})? ?[kmg](bps)?')
        THEN regexp_extract(bandwidth, '[\d.]+')::DECIMAL(18, 3)
            * CASE regexp_extract(lower(bandwidth), '[kmg]') WHEN 'k' THEN 1 WHEN 'm' THEN 1000 ELSE 1000000 END
        END AS kbps
    FROM upe_main)
SELECT lower(d.epe_name) AS device, count(c.epe_name) AS circuits, circuits - count(kbps) AS unreadable_circuits,
    coalesce(sum(kbps), 0)::DOUBLE AS total_kbps, max(kbps)::DOUBLE AS max_kbps
FROM epe_main d LEFT JOIN sold c ON lower(c.epe_name) = lower(d.epe_name) WHERE d.epe_name IS NOT NULL GROUP BY 1"""
