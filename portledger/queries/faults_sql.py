"""SQL equivalents of the fault queries."""

from portledger.queries import common_sql as sql
from portledger.queries.common_sql import DAILY

CLASSIFY_FAULTS = f"""
SELECT red_id, {sql.CARD_NUMBER} AS card_number,
    concat_ws(',', if(d.epe_name IS NULL, '01474', NULL), if(d.epe_name IS NOT NULL AND ip IS NULL, '01478', NULL),
        if(epe_card IS NULL, '01479', NULL), if(epe_slot IS NULL, '01480', NULL), if(epe_port IS NULL, '01481', NULL),
        if(card_number > 30, '01487', NULL), if(epe_card IS NULL, '01488', NULL)) AS matched_codes,
    if(matched_codes = '', '', 'REMM-IVDB-' || right(matched_codes, 5)) AS remark_code,
    if(matched_codes = '', '0', '1') AS faulty
FROM upe_main c LEFT JOIN epe_main d ON lower(c.epe_name) = lower(d.epe_name)"""

FAULT_ROLLUP = f"""
SELECT CASE grouping(r, w, z) WHEN 0 THEN 'zone' WHEN 1 THEN 'territory' WHEN 3 THEN 'region' ELSE 'total' END AS level,
    coalesce(r, '') AS region_code, coalesce(w, '') AS wilayah_code, coalesce(z, '') AS zone_code,
    count(*) AS report_rows, count(*) FILTER (remark_code <> '') AS faulty_rows,
    count(DISTINCT lower(epe_name)) AS devices, faulty_rows / report_rows AS fault_share
FROM (SELECT epe_name, remark_code, coalesce(upper(region_code), 'UNKNOWN') AS r,
        coalesce(upper(wilayah_code), 'UNKNOWN') AS w, coalesce(upper(zone_code), 'UNKNOWN') AS z
    FROM {sql.circuits_with_fault_codes()} LEFT JOIN inv_detail ON lower(exc) = lower(exc_abb))
GROUP BY ROLLUP (r, w, z) HAVING report_rows > 0"""

WORST_DEVICES_PER_REGION = f"""
SELECT region_code, (row_number() OVER (PARTITION BY region_code ORDER BY faulty_circuits DESC, device))::INT AS place,
    device, circuits, faulty_circuits
FROM (SELECT coalesce(upper(region_code), 'UNKNOWN') AS region_code, lower(epe_name) AS device,
        count(DISTINCT red_id) AS circuits, count(DISTINCT red_id) FILTER (remark_code <> '') AS faulty_circuits
    FROM {sql.circuits_with_fault_codes()} LEFT JOIN inv_detail ON lower(exc) = lower(exc_abb) GROUP BY 1, 2)
WHERE faulty_circuits > 0 QUALIFY place <= 10"""

CUSTOMER_FAULT_EXPOSURE = f"""
SELECT lower(customer_account) AS customer, count(*) AS circuits,
    count(*) FILTER (remark_code <> '') AS faulty_circuits,
    count(DISTINCT service_id) AS services, count(DISTINCT service_id) FILTER (remark_code <> '') AS affected_services,
    services - count(DISTINCT service_id) FILTER (remark_code = '') AS fully_affected_services
FROM {sql.circuits_with_fault_codes()} JOIN {sql.preferred_profiles()} ON lower(red_group_id) = lower(service_id)
WHERE customer_account IS NOT NULL GROUP BY 1"""

REPORT_FAULT_CHANGES = f"""
SELECT coalesce(n.red_id, o.red_id) AS red_id, o.remark_code AS old_code, n.remark_code AS new_code,
    CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed' WHEN old_code = '' THEN 'broken'
        WHEN new_code = '' THEN 'repaired' ELSE 'recoded' END AS change
FROM {sql.circuits_with_fault_codes()} o
FULL JOIN {sql.circuits_with_fault_codes(sql.circuit_master(), sql.device_master())} n ON lower(o.red_id) = lower(n.red_id)
WHERE old_code IS DISTINCT FROM new_code"""

FAULT_AGE = f"""
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS runs_back
    FROM (SELECT delivery_date AS run_date FROM upe_staging UNION SELECT delivery_date FROM epe_staging)),
unbroken AS (
    SELECT lower(red_id) AS circuit, remark_code, run_date
    FROM runs, LATERAL {sql.circuits_with_fault_codes(sql.circuit_master(DAILY, "run_date"), sql.device_master(DAILY, "run_date"))}
    WHERE remark_code <> '' QUALIFY runs_back = row_number() OVER (PARTITION BY circuit ORDER BY run_date DESC))
SELECT circuit, arg_max(remark_code, run_date) AS remark_code, min(run_date) AS faulty_since, count(*) AS faulty_runs
FROM unbroken GROUP BY 1"""
