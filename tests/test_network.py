"""Compare the network analyses with plain Python reference implementations on the same graph."""

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import DataFrameWriter

from portledger import tables
from portledger.analyses.network import Network
from portledger.operators import paths
from portledger.queries import network
from tests.support import (
    assert_rows_equal,
    frame,
    read_records,
    sample_dir,
    run_checks_concurrently,
    write_tables,
)


def bfs_distances(neighbours, start, without=frozenset()):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node]:
            if neighbour not in distances and {node, neighbour} != without:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def read_neighbours(data_dir):
    names = (row["epe_name"] for row in read_records(data_dir, tables.DEVICE_MASTER))
    neighbours = {name.lower(): set() for name in names if name is not None}
    for core in read_records(data_dir, tables.CORE_MASTER):
        endpoints = {
            name.lower() for name in (core["ne_id"], core["ne_id2"]) if name is not None
        } & neighbours.keys()
        for endpoint in endpoints:
            neighbours[endpoint] |= endpoints - {endpoint}
    return neighbours


def path(prefix, length):
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def make_ring(prefix, length):
    return [*path(prefix, length - 1), (f"{prefix}{length - 1}", f"{prefix}0")]


def shapes():
    """Return links that form long chains, rings, a hub, equidistant head nodes and a random subgraph."""
    rng = random.Random(7)
    return [
        *path("chain", 150),
        ("NPE-chain", "chain0"),
        *[(f"chain{n}", f"spur{n}") for n in range(20, 150, 4)],
        *[(f"spur{n}", f"twig{n}-{side}") for n in range(20, 150, 4) for side in "ab"],
        *[(f"chain{n}", f"chain{n + 2}") for n in range(21, 140, 12)],
        *make_ring("bare", 37),
        *make_ring("left", 5),
        *make_ring("right", 3),
        *path("bar", 9),
        ("left2", "bar0"),
        ("bar9", "right1"),
        *path("tail", 40),
        ("tail0", "bar4"),
        *make_ring("npe", 4),
        *[("hub", f"leaf{n}") for n in range(60)],
        ("npe-b", "tie"),
        ("tie", "NPE-A"),
        ("tie", ""),
        ("pair-É", "PAIR-2"),
        ("pair-2", "pair-é"),
        ("alone", "ALONE"),
        *[(f"t{rng.randrange(120)}", f"t{rng.randrange(120)}") for _ in range(130)],
        *[(f"npe-t{n}", f"t{n}") for n in range(4)],
    ]


def make_inventory_from_links(links):
    names = {name.lower(): name for link in links for name in link}
    dangling_links = [("hub", None), ("hub", "stranger"), ("stranger", "chain3")]
    return {
        tables.DEVICE_MASTER: [
            {"epe_name": name} for name in [*names.values(), "npe-uncabled", None, None]
        ],
        tables.CORE_MASTER: [
            {"ne_id": src, "ne_id2": dst} for src, dst in links + dangling_links
        ],
    }


def islands(neighbours):
    for device in neighbours:
        component = bfs_distances(neighbours, device)
        yield device, min(component), len(component)


def nearest_heads(neighbours):
    for device in neighbours:
        heads = [
            (hops, name)
            for name, hops in bfs_distances(neighbours, device).items()
            if name.startswith("npe")
        ]
        yield device, *min(heads, default=(None, None))


def backbone_by_peeling(neighbours):
    backbone = set(neighbours)
    while leaves := {
        device for device in backbone if len(neighbours[device] & backbone) < 2
    }:
        backbone -= leaves
    for device in neighbours:
        nearest = next(
            (name for name in bfs_distances(neighbours, device) if name in backbone),
            None,
        )
        yield device, len(neighbours[device]), device in backbone, nearest


def splitting_links(neighbours):
    for a, b in ((a, b) for a in neighbours for b in neighbours[a] if a < b):
        component = bfs_distances(neighbours, a, without={a, b})
        if b not in component:
            yield a, b, min(
                len(component), len(bfs_distances(neighbours, b, without={a, b}))
            )


REFERENCE_IMPLEMENTATIONS = {
    network.network_islands: islands,
    network.hops_to_head_node: nearest_heads,
    network.ring_membership: backbone_by_peeling,
    network.critical_links: splitting_links,
}


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    shapes_dir = write_tables(
        tmp_path_factory.mktemp("network"), make_inventory_from_links(shapes())
    )

    def check(query, cabling):
        data_dir = shapes_dir if cabling == "shapes" else sample_dir("sf0.01")
        assert_rows_equal(
            query(spark, data_dir),
            REFERENCE_IMPLEMENTATIONS[query](read_neighbours(data_dir)),
        )

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("cabling", ["shapes", "sample"])
@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(outcome, query, cabling):
    outcome(query=query, cabling=cabling)


@pytest.mark.parametrize("question", [Network.islands, Network.hops_to_head_node])
def test_long_chain_with_spurs_converges_in_few_iterations(
    spark, monkeypatch, question
):
    links = [
        ("npe", "n0"),
        *path("n", 2000),
        *[(f"n{n}", f"spur{n}") for n in range(2000)],
    ]
    devices_df = frame(spark, "epe_name", {(name,) for link in links for name in link})
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )
    assert (
        question(Network.of(devices_df, frame(spark, "ne_id, ne_id2", links)))
        .dropna()
        .count()
        == 4002
    )
    assert len(writes) < 40


def test_early_graph_reduction_preserves_distances(spark, monkeypatch, tmp_path):
    rng, links = random.Random(11), []
    for component in range(60):
        names = [
            f"{'npe' if rng.random() < 0.04 else 'epe'}-{component}-{n}"
            for n in range(40)
        ]
        links += [
            (names[n], names[max(n - rng.randint(1, 3), 0)]) for n in range(1, 40)
        ]
        links += [
            (names[n], names[n - rng.randint(2, 5)])
            for n in rng.sample(range(5, 40), component % 20)
        ]
    monkeypatch.setattr(paths, "PASSES_BEFORE_THINNING", 1)
    data_dir = write_tables(tmp_path, make_inventory_from_links(links))
    assert_rows_equal(
        network.hops_to_head_node(spark, data_dir),
        nearest_heads(read_neighbours(data_dir)),
    )


def expected_billing_groups(data_dir):
    neighbours = defaultdict(set)
    for row in read_records(data_dir, tables.CUSTOMER_MASTER) + read_records(
        data_dir, tables.CUSTOMER_FEED
    ):
        if row["service_id"]:
            service = ("service", row["service_id"].lower())
            neighbours[service] |= set()
            if row["billing_account_no"] not in (None, "", "0"):
                account = ("account", row["billing_account_no"].lower())
                neighbours[service].add(account)
                neighbours[account].add(service)
    for node in [node for node in neighbours if node[0] == "service"]:
        group = bfs_distances(neighbours, node)
        services = [name for kind, name in group if kind == "service"]
        yield node[1], min(services), len(services), len(group) - len(services)


def test_billing_groups_on_sample_tables(spark):
    assert_rows_equal(
        network.billing_groups(spark, sample_dir("sf0.01")),
        expected_billing_groups(sample_dir("sf0.01")),
    )


def test_billing_groups_are_transitive_and_ignore_placeholders(spark, tmp_path):
    chain = [(f"S{n + offset}", f"A{n}") for n in range(30) for offset in (0, 1)]
    edge_cases = [
        ("x", "0"),
        ("y", "0"),
        ("x", ""),
        ("y", None),
        ("", "A1"),
        (None, "A1"),
    ]
    edge_cases += [("s0", "own"), ("É", "b"), ("z", "B")]
    inventory = {
        table: [
            {"service_id": service, "billing_account_no": account}
            for service, account in rows
        ]
        for table, rows in (
            (tables.CUSTOMER_MASTER, chain),
            (tables.CUSTOMER_FEED, edge_cases * 2),
        )
    }
    data_dir = write_tables(tmp_path, inventory)
    expected = list(expected_billing_groups(data_dir))
    assert {("s30", "s0", 31, 31), ("y", "y", 1, 0), ("é", "z", 2, 1)} <= set(expected)
    assert_rows_equal(network.billing_groups(spark, data_dir), expected)
