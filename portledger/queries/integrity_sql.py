"""SQL equivalents of the integrity queries."""

from portledger.queries import common_sql as sql

FIND_ORPHANS = """
SELECT red_id, red_group_id, epe_name FROM upe_main
WHERE lower(epe_name) NOT IN (SELECT lower(epe_name) FROM epe_main)"""

FLAG_ORPHANS = """
SELECT arrival_seq, ne_id, lower(ne_id) NOT IN (SELECT lower(epe_name) FROM epe_main) AS not_in_master,
    lower(ne_id) NOT IN (SELECT lower(epe_name) FROM epe_staging) AS not_in_feed
FROM flash_staging"""

COUNT_ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}.{key}' AS child, count(*) AS child_rows, count(*) - count(key) AS null_rows,
        count(key) FILTER (absent IS NOT FALSE) AS orphan_rows,
        count(DISTINCT key) FILTER (absent IS NOT FALSE) AS orphan_keys,
        count(DISTINCT key) FILTER (absent) AS logged_keys
    FROM (SELECT lower({key}) AS key, lower({key}) NOT IN (SELECT lower({parent_key}) FROM {parent}) AS absent
        FROM {child})"""
    for child, key, parent, parent_key in (
        ("upe_main", "epe_name", "epe_main", "epe_name"),
        ("flash_staging", "ne_id", "epe_main", "epe_name"),
        ("upe_main", "red_group_id", "customer_profile_main", "service_id"),
        ("epe_main", "exc", "inv_detail", "exc"),
    )
)

DUPLICATE_KEYS = """
SELECT delivery_date, nullif(lower(epe_name), '') AS device, count(*) AS feed_rows, min(arrival_seq) AS first_seq,
    count(DISTINCT nullif(lower(serial), '')) AS serials,
    count(*) FILTER (lower(status) = 'in service') AS in_service_rows,
    count(*) FILTER (lower(status) = 'pending installation') AS pending_rows
FROM epe_staging GROUP BY ALL HAVING feed_rows > 1"""

RESOLVE_AMBIGUOUS_DEVICES = f"""
SELECT *, (SELECT count(*) FROM upe_main WHERE lower(epe_name) = device) AS circuits,
    EXISTS (FROM epe_main WHERE lower(epe_name) = device) AS in_master
FROM (SELECT delivery_date, lower(epe_name) AS device, count(*) AS feed_rows, CASE
        WHEN count(*) FILTER (serves) = 1 THEN min(arrival_seq) FILTER (serves)
        WHEN count(DISTINCT content) = 1 THEN min(arrival_seq) END AS proposed_seq
    FROM (SELECT *, lower(status) = 'in service' AS serves,
        [lower(v) FOR v IN [customer_id, ptt, exc, status, vendor, model_eq, serial, ip]] AS content
        FROM {sql.VALIDATED_DEVICES} WHERE reason IS NULL AND epe_name IS NOT NULL)
    GROUP BY 1, 2 HAVING feed_rows > 1)"""

ONE_PER_KEY_CONFLICTS = f"""
SELECT counts.*, customer_ref_id, customer_account, commercial_slg
FROM (SELECT lower(service_id) AS service, count(*) AS profiles, count(DISTINCT lower(customer_account)) AS customers,
    count(DISTINCT lower(commercial_slg)) AS levels FROM customer_profile_main GROUP BY 1) counts
JOIN {sql.preferred_profiles()} ON service = lower(service_id) WHERE customers > 1 OR levels > 1"""

COMPOSITE_KEY_COLLISIONS = f"""
SELECT lower({sql.CIRCUIT_KEY}) AS key_text,
    count(DISTINCT [lower(red_group_id), lower(epe_name), lower(epe_card), lower(epe_slot), lower(epe_port),
        lower(primary_no), lower(role)]) AS variants,
    count(*) AS feed_rows, min(arrival_seq) AS first_seq
FROM upe_staging GROUP BY 1 HAVING variants > 1"""

SHARED_DEVICE_IDENTIFIERS = """
WITH sightings AS (SELECT epe_name, ip, serial FROM epe_main UNION SELECT epe_name, ip, serial FROM epe_staging)
SELECT kind, identifier, count(DISTINCT device) AS devices, min(device) AS first_device, max(device) AS last_device
FROM (SELECT 'ip' AS kind, lower(replace(ip, chr(13), '')) AS identifier, lower(epe_name) AS device FROM sightings
    UNION ALL SELECT 'serial', lower(serial), lower(epe_name) FROM sightings)
WHERE identifier <> '' AND device <> '' GROUP BY ALL HAVING devices > 1"""

# Two names are within edit distance 1 if each has at most one character between a common prefix and suffix.
SUGGEST_DEVICE_NAMES = """
WITH known AS (SELECT lower(epe_name) AS name FROM epe_main WHERE epe_name IS NOT NULL),
strangers AS (
    SELECT lower(epe_name) AS unknown_name, count(*) AS feed_rows
    FROM (SELECT epe_name FROM upe_staging UNION ALL SELECT ne_id FROM flash_staging)
    WHERE epe_name <> '' AND lower(epe_name) NOT IN (FROM known) GROUP BY 1),
cuts AS (
    SELECT name, left(name, kept) AS head, substr(name, kept + gap + 1) AS tail
    FROM (SELECT name, unnest(range(length(name) + 1)) AS kept
            FROM (FROM known UNION SELECT unknown_name FROM strangers)),
        range(2) gaps(gap))
SELECT unknown_name, feed_rows, count(DISTINCT k.name) AS candidates, min(k.name) AS suggestion
FROM strangers JOIN cuts u ON u.name = unknown_name
LEFT JOIN (FROM cuts SEMI JOIN known USING (name)) k USING (head, tail) GROUP BY ALL"""

SIMILAR_CUSTOMER_NAMES = """
WITH names AS (
    SELECT lower(customer_account) AS name FROM customer_profile_main
    UNION SELECT lower(customer_account) FROM customer_profile_daily),
pieces AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS piece FROM names))
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8"""
