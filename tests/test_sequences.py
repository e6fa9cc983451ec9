"""Test that skewed keys processed in blocks give the same result as keys processed in a single window partition."""

import random
from datetime import timedelta

import pytest

from portledger import tables
from portledger.analyses.history import build_line_versions
from portledger.operators.sequences import join_as_of
from portledger.queries import history_sql, streams_sql
from portledger.sources.parquet import empty_table, read_table, read_tables
from portledger.streaming.circuit_moves import LINE_POSITIONS, line_positions, moves
from tests.support import assert_matches_sql, assert_rows_equal, jan_timestamp, frame


@pytest.mark.parametrize("long_key_rows", [0, 30, 10_000])
def test_as_of_join_matches_brute_force_search(spark, long_key_rows):
    rng = random.Random(5)
    seconds = [
        jan_timestamp(day, 0, 0, second) for day in range(1, 9) for second in range(4)
    ]
    times = [second + timedelta(microseconds=n) for second in seconds for n in range(3)]
    keys = ["hub"] * 8 + ["HUB", "spur", "other", None]
    records = {
        (rng.choice(["hub"] * 9 + ["Spur", None]), rng.choice([*times, None])): n
        for n in range(30)
    }
    lookups = [(rng.choice(keys), rng.choice([*times, None])) for _ in range(400)]

    def get_value_as_of(key, time):
        versions = [
            (valid_from, n)
            for (name, valid_from), n in records.items()
            if name and valid_from and key.lower() == name.lower()
        ]
        return max(
            (version for version in versions if version[0] <= time),
            default=(None, None),
        )[1]

    joined_df = join_as_of(
        frame(spark, "key, time timestamp_ntz", lookups),
        frame(
            spark,
            "key, time timestamp_ntz, n int",
            [(*key_and_time, n) for key_and_time, n in records.items()],
        ),
        "key",
        "time",
        long_key_rows,
    )
    assert_rows_equal(
        joined_df,
        [
            (key, time, key and time and get_value_as_of(key, time))
            for key, time in lookups
        ],
    )


def test_line_versions_match_sql_for_skewed_keys(spark, awkward_dir):
    raw_dfs = read_tables(
        spark, awkward_dir, tables.CIRCUIT_ARCHIVE, tables.CIRCUIT_FEED
    )
    assert_matches_sql(
        build_line_versions(*raw_dfs, long_key_rows=5),
        awkward_dir,
        history_sql.CIRCUIT_VERSIONS,
    )


def test_circuit_moves_match_sql_for_skewed_keys(spark, awkward_dir):
    positions_df = line_positions(read_table(spark, awkward_dir, tables.CIRCUIT_FEED))
    alerts_df = moves(
        empty_table(spark, LINE_POSITIONS), positions_df, long_key_rows=100
    )
    assert_matches_sql(alerts_df, awkward_dir, streams_sql.STREAM_CIRCUIT_MOVES)
