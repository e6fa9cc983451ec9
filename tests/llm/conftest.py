from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from portledger.llm.queries import read_corpus_table
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_labels,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, odd_rows) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), odd_rows, make_edge_case_labels()
    )


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus) -> DataFrame:
    return read_corpus_table(spark, odd_corpus)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
