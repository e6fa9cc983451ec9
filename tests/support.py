"""Helpers for building small test tables and comparing results as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from portledger import tables
from portledger.tables import Table

INPUT_TABLES = (
    tables.CIRCUIT_FEED,
    tables.DEVICE_FEED,
    tables.CORE_FEED,
    tables.CUSTOMER_FEED,
    *tables.MASTERS,
    tables.CIRCUIT_ARCHIVE,
    tables.GEOGRAPHY,
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def january(day: int) -> date:
    return date(2024, 1, day)


def jan_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2024, 1, day, hour, minute, second)


def _to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Missing columns are null, except ``arrival_seq`` (row order) and ``delivery_date`` (31 January)."""
    records = [
        {"arrival_seq": seq, "delivery_date": january(31), **row}
        for seq, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples. Untyped columns in ``schema`` default to string."""
    types = dict((*column.split(), "string")[:2] for column in schema.split(","))
    return create_df(
        spark, Table("frame", types), [dict(zip(types, row)) for row in rows]
    )


def write_rows(output_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), output_dir / f"{table.name}.parquet")


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[Table, Iterable[Mapping]],
    without: Table | None = None,
) -> str:
    """Write all input tables except ``without`` to ``output_dir``. Tables missing from ``rows_by_table`` are empty."""
    for table in set(INPUT_TABLES) - {without}:
        write_rows(output_dir, table, rows_by_table.get(table, []))
    return str(output_dir)


def read_records(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset. Floats are rounded to 12 significant digits so summation order does not matter."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, or the initial plan otherwise."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, expected)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run ``check`` in a thread pool with the parameters of each selected test that uses the calling fixture.

    Use as a fixture body with ``yield from``. Small Spark jobs spend most of their time in query planning, so running
    them concurrently saves minutes. Each test calls the fixture with its own parameters; the call blocks until that
    check finishes and re-raises any exception.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
