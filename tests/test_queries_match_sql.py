"""Run every query on sample, edge-case and empty tables. Queries with reference SQL must match DuckDB row for row."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from portledger.queries.catalog import get_all_queries, get_reference_sql
from portledger.sources.scratch import scratch_scope
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    sample_dir,
    run_checks_concurrently,
)

QUERIES = get_all_queries()
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def outcome(request, spark, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, path):
        assert not UNSCALABLE_OPERATORS.findall(get_physical_plan(writer._df))
        original_write(writer, path)

    def check(name, tables):
        with scratch_scope():
            result_df = QUERIES[name](spark, data_dirs[tables])
            assert not UNSCALABLE_OPERATORS.findall(get_physical_plan(result_df))
            if sql := get_reference_sql(QUERIES[name]):
                assert_matches_sql(result_df, data_dirs[tables], sql)
            else:
                assert bool(result_df.collect()) == (tables != "empty")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_result_and_physical_plans(outcome, name, tables):
    outcome(name=name, tables=tables)
