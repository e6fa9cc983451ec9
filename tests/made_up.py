"""Two synthetic test inventories with deliberate data quality issues. All names, accounts and addresses are fictitious."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from portledger import tables
from portledger.plans.feeds import FEEDS
from portledger.tables import Table
from tests.support import jan_timestamp, january

Inventory = dict[Table, list[dict]]


def _rows(columns: str, *values: tuple) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True), updated=jan_timestamp(30))
        for row in values
    ]


def make_small_inventory() -> Inventory:
    """Build one day of feeds with empty master tables. Nearly every row exercises one business rule."""
    earlier_date = date(2020, 1, 1)
    later_date = date(2021, 1, 1)
    return {
        tables.CIRCUIT_FEED: _rows(
            "red_group_id upe_name upe_vendor upe_port_status epe_name epe_card epe_slot epe_port role "
            "service_sla_slg physical_group_slg primary_no",
            (
                "S1",
                "U1",
                "LUCENT",
                "Activated",
                "E1",
                "1",
                "2",
                "3",
                "PRIMARY",
                "G",
                "P",
                "N1",
            ),
            (
                "S1",
                "U2",
                "HUAWEI",
                "Activated",
                "E1",
                "1",
                "2",
                "3",
                "primary",
                "G",
                "P",
                "N1",
            ),
            (
                "",
                "U3",
                "HUAWEI",
                "Activated",
                "E1",
                "1",
                "2",
                "x",
                "PRIMARY",
                "G",
                "P",
                "N3",
            ),
            (
                "S4",
                "U4",
                "HUAWEI",
                "Activated",
                "E1",
                "1",
                "2",
                "x",
                "BACKUP",
                "G",
                "P",
                "N4",
            ),
            ("S5", "U5", "HUAWEI", "Available", "E1", "", "2", "3", "", "", "", "N5"),
            (
                "S6",
                "EU6",
                "HUAWEI",
                "In Service",
                "E1",
                "31a",
                "2",
                "3a",
                None,
                "G",
                "P",
                "N6",
            ),
            (
                "S7",
                "U7",
                "HUAWEI",
                "Activated",
                "E2",
                "30",
                None,
                "",
                "ACTIVE",
                "G",
                "P",
                "N7",
            ),
            (
                "S8",
                "U8",
                "HUAWEI",
                "Activated",
                "E2",
                "1",
                None,
                "4",
                "PASSIVE",
                "G",
                "P",
                "N8",
            ),
            (
                None,
                "U9",
                "OTHER",
                None,
                "E2",
                "1",
                "",
                "-5",
                "SECONDARY",
                "G",
                "P",
                "N9",
            ),
            (
                "S10",
                "U10",
                "HUAWEI",
                "Retired",
                "E1",
                "1",
                "2",
                "6",
                "PRIMARY",
                "G",
                "P",
                "1" * 21,
            ),
            (
                "S11",
                "U11",
                "HUAWEI",
                "Activated",
                "E7",
                "1",
                "2",
                "7",
                "PRIMARY",
                "G",
                "P",
                "N11",
            ),
            (
                "S12",
                "U12",
                "HUAWEI",
                "Activated",
                "e4",
                "1",
                "2",
                "8",
                "PRIMARY",
                "G",
                "P",
                "N12",
            ),
        ),
        tables.DEVICE_FEED: _rows(
            "customer_id exc epe_name status vendor ip",
            ("C1", "X1", "E1", "In Service", "ALCATEL", "10.0.0.1\r"),
            ("C2", "X2", "E2", "Pending Installation", "HUAWEI", "\r"),
            ("C3", "X1", "E3-sh1", "In Service", "HUAWEI", "10.0.0.3"),
            ("C4", "X1", "E4", "Retired", "HUAWEI", "10.0.0.4"),
            ("C5", "X1", "E5", "In Service", "OTHER", "10.0.0.5"),
            ("xDUMMYx", "X1", "E6", "In Service", "NOKIA", "10.0.0.6"),
            ("C7", "X1", "E7", "In Service", "NOKIA", "10.0.0.7"),
            ("C8", "X1", "e7", "Pending Installation", "NOKIA", ""),
            (None, "X9", "E4", None, None, "10.0.0.9"),
        ),
        tables.CORE_FEED: _rows(
            "cable_name core_no ne_id ne_shelf ne_slot ne_port",
            ("CB", "2", "E1", "1", "2", "3"),
            ("CA", "10", "E1", "1", "2", "3"),
            ("CZ", "2", "E1", "1", "2", "3"),
            ("CA", "4", "E1", "1", "2", "3"),
            ("CC", "1", "E1", "?", "2", "3"),
            ("CD", "1", "E2", "1", "", "4"),
            ("CE", "1", "E4", "1", "2", "8x"),
            ("CF", "1", "E1", "1", "2", "?"),
            ("CG", "1", "E1", "1", "2", None),
            ("CH", "1", "E7", "1", "2", "7"),
        ),
        tables.CUSTOMER_FEED: _rows(
            "service_id status installation_date billing_account_no customer_account commercial_slg",
            ("S1", "Active", earlier_date, "B2", "Alpha", "Gold"),
            ("S1", "ACTIVE", later_date, "B1", "Beta", "Silver"),
            ("S1", "Active", earlier_date, "B2", "Gamma", "Gold"),
            ("", "Active", earlier_date, None, "Delta", ""),
            ("S5", "Active", earlier_date, "0", "", ""),
            ("S6", "Inactive", earlier_date, "B6", None, ""),
            ("S123456789012", "Active", earlier_date, "B7", "Eta", "Gold"),
            ("S8", None, earlier_date, "B8", "Theta", "Gold"),
            ("S9", "Suspended", earlier_date, "B9", "Iota", "Gold"),
            ("é" * 7, "Active", earlier_date, "B10", "Kappa", "Gold"),
        ),
        tables.GEOGRAPHY: _rows(
            "exc zone_code wilayah_code region_code",
            ("X1", "Z1", "W1", "R1"),
            ("X2", "Z2", "W2", "R2"),
        ),
    }


_DEVICES = [f"EPE-{n}" for n in range(40)] + [
    "NPE-É",
    "NPE-2",
    "EPE-😀",
    "E",
    "EPE-1-SH2",
    "EPE-1 ",
    "EPE-1/1",
]
_SKEWED_DEVICES = _DEVICES + ["NPE-É"] * 30 + ["EPE-1", "EPE-2"] * 12
_POSITIONS = (
    ["1"] * 22 + ["2"] * 6 + ["01", "-1", "?", "8x", "1\r", "1\n", " 1", "７", "1/1"]
)
_SERVICES = (
    [f"SV{n}" for n in range(50)]
    + ["SVÜ"] * 10
    + ["S" * 12, "S" * 13, "é" * 7, "SV1_EPE"]
)
_VENDORS = ["HUAWEI"] * 4 + ["NOKIA", "ALCATEL", "ALCATEL-LUCENT", "LUCENT", "Other"]
_LEVELS = ["Gold", "Silver", "Bronze"]
_CUSTOMERS = [
    "Acme Trading Ltd",
    "Acme Trading Ltd.",
    "Acme Tradings Ltd",
    "Ü 物流",
    "Ü 物流 ",
    "ab",
    "aaa",
    "aaaa",
]
_VALUES_BY_COLUMN = {
    **dict.fromkeys(["epe_name", "ne_id"], _SKEWED_DEVICES),
    **dict.fromkeys(
        ["epe_slot", "epe_port", "ne_shelf", "ne_slot", "ne_port"], _POSITIONS
    ),
    **dict.fromkeys(["red_group_id", "service_id"], _SERVICES),
    **dict.fromkeys(["vendor", "upe_vendor"], _VENDORS),
    **dict.fromkeys(["service_sla_slg", "commercial_slg"], _LEVELS),
    "ne_id2": _DEVICES + ["UPE-1"] * 150,
    "epe_card": _POSITIONS
    + ["30", "31a", "30.5", "4e1", ".5e2", "\t+31", "1e999", "3.e1", "x31"],
    "role": ["PRIMARY", "PRIMARY", "SECONDARY", "ACTIVE", "PASSIVE", "BACKUP"],
    "upe_port_status": ["Activated"] * 4 + ["Available", "In Service", "Retired"],
    "upe_name": ["NTU-1", "ETU-1", "UPE-1", "\nN"],
    "primary_no": ["LN1"] * 6 + ["LN2", "LN3", "é" * 10, "é" * 11],
    "bandwidth": [
        "512K",
        "1.5M",
        "10G",
        "100 Mbps",
        "0.001k",
        "999999.999G",
        "1234567M",
        "1.2345M",
        "2M\n",
        "fast",
    ],
    "customer_id": ["OWN1"] * 9 + ["a dummy"],
    "exc": ["XA", "XB", "XC", "XD", "XÉ", "XF", "XG"],
    "ip": ["10.0.0.1", "10.0.0.1\r", "\r", "10.0.\r0.2", "0.0.0.0", "FE80::A"],
    "serial": [f"SN{n}" for n in range(60)],
    "cable_name": [f"FC-{n}" for n in range(14)] + ["FC,1", "FC-😀", "FC-７"],
    "core_no": ["1", "2", "3", "10", "1a"],
    "core_status": ["Used", "Spare", "Spare", "Faulty"],
    "billing_account_no": [f"B{n}" for n in range(3)] + ["0"],
    "customer_account": _CUSTOMERS,
    "installation_address": [
        '1 "Long" Road, Flat 2',
        "a\\b\\",
        "two\nlines",
        "two\r\nlines",
        " NULL ",
        "NULL",
        "\r",
    ],
}
_STATUSES = {
    "vendor": ["In Service"] * 4 + ["Pending Installation", "Retired"],
    "service_id": ["Active"] * 5 + ["Inactive", "Suspended"],
}
# Each feed has different gaps in its delivery dates.
_DELIVERY_DAYS = {
    tables.CIRCUIT_FEED: [12, 20, 21, 24, 28, 29],
    tables.DEVICE_FEED: [20, 22, 23, 24, 25, 26, 27, 28, 30],
    tables.CORE_FEED: [19, 21, 22, 26, 31],
    tables.CUSTOMER_FEED: [20, 23, 27, 28, 29],
}
_CUTOFFS = [
    datetime(2023, 12, 2),
    jan_timestamp(3),
    jan_timestamp(15),
    jan_timestamp(24),
]
_TIMESTAMPS = [
    *_CUTOFFS,
    *[cutoff - timedelta(microseconds=1) for cutoff in _CUTOFFS],
    *[jan_timestamp(day, 23, day) for day in range(18, 31, 2)],
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    None,
]


def _make_random_row(table: Table, rng: random.Random) -> dict:
    choices = _VALUES_BY_COLUMN | {
        "status": next(
            (_STATUSES[name] for name in _STATUSES if name in table.types), []
        )
    }
    if "vendor" in table.types:
        choices["epe_name"] = _DEVICES
    row = {
        "updated": rng.choice(_TIMESTAMPS),
        "installation_date": rng.choice([date(2020, 2, 29)] * 4 + [None]),
    }
    for name in table.text_columns:
        value = rng.choice(choices.get(name, ["a", "b", "unknown"]))
        row[name] = rng.choices([value, value.swapcase(), "", None], [78, 15, 3, 4])[0]
    return row


def make_random_inventory(seed: int, size: int = 600) -> Inventory:
    """Generate random low-cardinality tables with frequent key collisions, timestamp ties, nulls and edge-case strings."""
    rng = random.Random(seed)
    inventory = {
        tables.CIRCUIT_ARCHIVE: [
            _make_random_row(tables.CIRCUIT_ARCHIVE, rng) for _ in range(size // 2)
        ]
        * 2,
        tables.GEOGRAPHY: [_make_random_row(tables.GEOGRAPHY, rng) for _ in range(9)],
    }
    for feed in FEEDS:
        count = size if feed.key_template else size // 4
        feed_rows = [_make_random_row(feed.table, rng) for _ in range(count)]
        # Redeliver many rows to create duplicate keys, with different casing and one value changed.
        for row in rng.choices(feed_rows, k=count // 2):
            new_values, changed_column = _make_random_row(feed.table, rng), rng.choice(
                feed.table.text_columns
            )
            lowercased_row = {
                name: value.lower() if isinstance(value, str) else value
                for name, value in row.items()
            }
            feed_rows.append(
                rng.choice([row, lowercased_row])
                | {name: new_values[name] for name in (changed_column, "updated")}
            )
        arrival_seqs = rng.sample(range(-(2**45), 2**45), len(feed_rows))
        delivery_dates = [
            january(rng.choice(_DELIVERY_DAYS[feed.table])) for _ in feed_rows
        ]
        inventory[feed.table] = [
            row | {"arrival_seq": seq, "delivery_date": day}
            for row, seq, day in zip(feed_rows, arrival_seqs, delivery_dates)
        ]

        master_by_key = {}
        for row in rng.sample(feed_rows, count // 2 if feed.key_template else 45):
            key_fields = {
                name: "" if value is None else value for name, value in row.items()
            }
            key = (feed.key_template or "{epe_name}").format(**key_fields)
            # A stored key may differ from the key derived from the row's current column values.
            stored_row = rng.choice([row, row, _make_random_row(feed.table, rng)])
            master_by_key[key.lower()] = stored_row | {
                feed.key: rng.choice([key, key.lower()])
            }
        inventory[feed.master] = list(master_by_key.values())
    for table, required_column in (
        (tables.CORE_MASTER, "ne_id"),
        (tables.CUSTOMER_MASTER, "service_id"),
    ):
        inventory[table] = [
            row for row in inventory[table] if row[required_column] is not None
        ]
    inventory[tables.CORE_FEED] += rng.choices(
        inventory[tables.CORE_FEED][:40], k=size // 4
    )
    inventory[tables.DEVICE_MASTER] += [{"exc": "XA"}] * (2 * (seed % 2))
    return inventory
