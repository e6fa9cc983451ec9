"""Test the analysis queries on small synthetic datasets against hand-calculated results."""

import pytest

from portledger import tables
from portledger.queries.catalog import get_all_queries
from tests.support import (
    assert_rows_equal,
    jan_timestamp,
    january,
    run_checks_concurrently,
    write_tables,
)


def rows(columns, *values):
    """Build row dicts from tuples. `delivery_date` is given as a day of January and defaults to 31."""
    records = [dict(zip(columns.split(), row)) for row in values]
    return [
        row | {"delivery_date": january(row.get("delivery_date", 31))}
        for row in records
    ]


CIRCUIT_PORT = " ".join(tables.CIRCUIT_PORT_KEY)
CORE_PORT = " ".join(tables.CORE_PORT_KEY)

# Query name -> (input tables, columns to compare, expected rows).
EXAMPLES = {
    "near_miss_ports": (
        {
            tables.CIRCUIT_MASTER: rows(
                f"red_id {CIRCUIT_PORT}",
                ("cabled", "E1", "1", "2", "7"),
                ("zero", "e1", "1", "2", "07"),
                ("space", "E1", "1 ", "2", "7"),
                ("elsewhere", "E1", "1", "2", "70"),
            ),
            tables.CORE_MASTER: rows(
                f"flash_id {CORE_PORT}",
                ("a", "E1", "1", "2", "7"),
                ("b", "E1", "1", "2", "7"),
            ),
        },
        "red_id position cabled_as cores",
        [("zero", "e1/1/2/07", "E1/1/2/7", 2), ("space", "E1/1 /2/7", "E1/1/2/7", 2)],
    ),
    "conflicting_duplicates": (
        {
            tables.CIRCUIT_FEED: rows(
                "delivery_date bandwidth qos updated",
                (30, "2M", "gold", jan_timestamp(10)),
                (30, "2m", "GOLD", jan_timestamp(11)),
                (30, "4M", None, jan_timestamp(12)),
                (30, "2M", "silver", None),
                (31, "8M", "gold", jan_timestamp(13)),
            )
        },
        "table_name arrival_seq kept_seq differing_columns is_newer",
        [
            ("upe_staging", 3, 1, "bandwidth,qos", True),
            ("upe_staging", 4, 1, "qos", False),
        ],
    ),
    "resolve_ambiguous_devices": (
        {
            tables.DEVICE_FEED: rows(
                "epe_name status serial",
                *[
                    ("Swap", "Pending Installation", "new"),
                    ("SWAP", "In Service", "old"),
                ],
                *[("Twin", "In Service", "s"), ("twin", "in service", "S")],
                *[("Clash", "In Service", "1"), ("Clash", "In Service", "2")],
                *[("Fine", "In Service", "1"), ("Fine", "Retired", "2")],
            ),
            tables.DEVICE_MASTER: rows("epe_name", ("swap",)),
            tables.CIRCUIT_MASTER: rows(
                "red_id epe_name", ("1", "clash"), ("2", "CLASH"), ("3", "Swap")
            ),
        },
        "device feed_rows proposed_seq circuits in_master",
        [
            ("swap", 2, 2, 1, True),
            ("twin", 2, 3, 0, False),
            ("clash", 2, None, 2, False),
        ],
    ),
    "fault_age": (
        {
            tables.CIRCUIT_MASTER: rows(
                f"red_id {CIRCUIT_PORT}",
                ("Relapse", "A", "1", "1", "1"),
                ("Always", "A", "1", None, "1"),
                ("Healed", "B", "1", "1", "1"),
            ),
            tables.DEVICE_MASTER: rows("epe_name", ("A",), ("B",)),
            tables.DEVICE_FEED: rows(
                "delivery_date epe_name ip",
                (20, "C", "ip"),
                (22, "A", "ip"),
                (25, "A", ""),
                (31, "B", "ip"),
            ),
        },
        "circuit remark_code faulty_since faulty_runs",
        [
            ("relapse", "REMM-IVDB-01478", january(25), 2),
            ("always", "REMM-IVDB-01480", january(20), 4),
        ],
    ),
    "fault_rollup": (
        {
            tables.CIRCUIT_MASTER: rows(
                f"red_id {CIRCUIT_PORT}",
                *[
                    ("1", "A", "30", "1", "1"),
                    ("2", "a", "31", "1", "1"),
                    ("3", "B", "1", "1", "1"),
                ],
                *[("4", "B", "2", "1", "1"), ("5", "unknown", None, None, None)],
            ),
            tables.DEVICE_MASTER: rows(
                "epe_name ip exc", ("A", "ip", "x"), ("B", "ip", "nowhere")
            ),
            tables.GEOGRAPHY: rows(
                "exc zone_code wilayah_code region_code", ("X", "z", "w", "r")
            ),
        },
        "level region_code wilayah_code zone_code report_rows faulty_rows devices fault_share",
        [
            ("zone", "R", "W", "Z", 2, 1, 1, 0.5),
            ("territory", "R", "W", "", 2, 1, 1, 0.5),
            ("region", "R", "", "", 2, 1, 1, 0.5),
            ("zone", "UNKNOWN", "UNKNOWN", "UNKNOWN", 2, 0, 1, 0.0),
            ("territory", "UNKNOWN", "UNKNOWN", "", 2, 0, 1, 0.0),
            ("region", "UNKNOWN", "", "", 2, 0, 1, 0.0),
            ("total", "", "", "", 4, 1, 2, 0.25),
        ],
    ),
    "delivery_drift": (
        {
            tables.CIRCUIT_FEED: rows(
                "delivery_date role", (20, "a"), (20, None), *[(25, "A")] * 3, (25, "")
            )
        },
        "column_name delivery_date previous_date distance",
        [
            (name, january(25), january(20), 0.5 if name == "role" else 0.0)
            for name in "bandwidth upe_vendor upe_port_status role product service_sla_slg physical_group_slg".split()
        ],
    ),
    "error_rate_spikes": (
        {
            tables.CORE_FEED: rows(
                "delivery_date ne_port",
                (20, "x"),
                *[(20, "1")] * 3,
                (21, "x"),
                (21, "1"),
                (22, "x"),
                (30, "x"),
            )
        },
        "occurrences feed_rows rate usual_rate spike",
        [
            (1, 4, 0.25, None, False),
            (1, 2, 0.5, 0.25, False),
            (1, 1, 1.0, 1 / 3, True),
            (1, 1, 1.0, None, False),
        ]
        + [
            (0, 4, 0.0, None, False),
            (0, 2, 0.0, 0.0, False),
            (0, 1, 0.0, 0.0, False),
            (0, 1, 0.0, None, False),
        ]
        * 5,
    ),
    "reconcile_geography": (
        {
            tables.DEVICE_MASTER: rows(
                "epe_name exc",
                ("A", "once"),
                ("B", "Thrice"),
                ("C", None),
                (None, "gone"),
            ),
            tables.CIRCUIT_MASTER: rows(
                "red_id epe_name", ("1", "a"), ("2", "b"), ("3", "B")
            ),
            tables.GEOGRAPHY: rows(
                "exc", ("ONCE",), ("thrice",), ("thrice",), ("THRICE",), (None,)
            ),
        },
        "exchange geography_rows devices circuits extra_report_rows",
        [("thrice", 3, 1, 2, 4), (None, 0, 1, 0, 0)],
    ),
    "reconcile_ports": (
        {
            tables.CIRCUIT_MASTER: rows(
                f"red_id red_group_id {CIRCUIT_PORT}",
                *[
                    ("1", "s", "E", "1", "1", "1"),
                    ("2", "S", "e", "1", "1", "1"),
                    ("3", "s", "E", "1", "1", "2"),
                ],
                *[
                    ("4", "t", "E", "1", "1", "2"),
                    ("5", None, "E", "1", "1", "3"),
                    ("6", "u", "E", None, "1", "1"),
                ],
            ),
            tables.CORE_MASTER: rows(
                f"flash_id {CORE_PORT}",
                ("a", "E", "1", "1", "1"),
                ("b", "E", "1", "1", "03"),
            ),
        },
        "port circuits services cores outcome",
        [
            ("1", 2, 1, 1, "matched"),
            ("2", 2, 2, 0, "contested"),
            ("3", 1, 0, 0, "no_core"),
        ]
        + [("03", 0, 0, 1, "no_circuit")],
    ),
    "reconcile_services": (
        {
            tables.CIRCUIT_MASTER: rows(
                "red_id red_group_id service_sla_slg",
                *[
                    ("1", "OK", "gold"),
                    ("2", "ok", None),
                    ("3", "off", "Gold"),
                    ("4", "free", "Gold"),
                    ("5", "", None),
                ],
            ),
            tables.CUSTOMER_MASTER: rows(
                "customer_ref_id service_id commercial_slg",
                *[
                    ("a", "ok", "GOLD"),
                    ("C", "off", "Gold"),
                    ("b", "OFF", "Silver"),
                    ("d", "idle", None),
                ],
            ),
        },
        "service circuits profiles commercial_slg mismatched_circuits outcome",
        [
            ("ok", 2, 1, "GOLD", 0, "matched"),
            ("off", 1, 2, "Silver", 1, "level_mismatch"),
            ("free", 1, 0, None, 0, "not_billed"),
            ("idle", 0, 1, None, 0, "no_circuit"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")

    def check(name):
        input_tables, columns, expected = EXAMPLES[name]
        result_df = get_all_queries()[name](
            spark, write_tables(folder / name, input_tables)
        )
        assert_rows_equal(result_df.select(columns.split()), expected)

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcome, name):
    outcome(name=name)
