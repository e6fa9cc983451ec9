from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from portledger.llm import queries
from portledger.session import run_concurrently
from portledger.sources.scratch import save
from tests.support import assert_rows_equal, run_checks_concurrently

DOCUMENT_QUERIES = [
    queries.document_shards,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.source_mix,
    queries.simhash_groups,
    queries.exact_copies,
    queries.document_languages,
]


def test_each_stage_consumes_the_previous_stage_output(spark, odd_corpus, odd_docs):
    docs_df, outputs = odd_docs, [odd_docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == odd_docs.dtypes
        docs_df = save(stage(spark, docs_df, odd_corpus))
        outputs.append(docs_df.collect())
    raw, language_filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    assert (
        set(raw)
        > set(language_filtered)
        > set(exact_deduped)
        > set(near_deduped)
        >= set(mixed)
    )
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in language_filtered}
    )
    assert {row.doc_id for row in near_deduped} >= set(range(1, 60))
    assert max(Counter(mixed).values()) == 3
    text_hashes = [(row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed]
    assert_rows_equal(
        [(row.doc_id, row.decoded_sha256) for row in encoded], text_hashes
    )
    assert_rows_equal(corpus_pipeline.run(spark, odd_corpus), encoded)


def test_later_stages_handle_unfiltered_edge_case_rows(
    spark, odd_corpus, odd_docs, odd_rows
):
    mixed_rows = corpus_pipeline.source_mixing(spark, odd_docs, odd_corpus).collect()
    assert set(mixed_rows) < set(odd_docs.collect()) and all(
        row.text.split() for row in mixed_rows
    )
    encoded_df = corpus_pipeline.byte_bpe(spark, odd_docs, odd_corpus).selectExpr(
        "doc_id", "n_tokens > 0"
    )
    assert_rows_equal(encoded_df, [(row[0], bool(row[1])) for row in odd_rows])


def test_document_queries_tolerate_invalid_utf8(spark, tmp_path):
    # The corrupted text is synthetic test data.
    df = spark.range(0, 4, 1, 1).selectExpr(
        "id AS doc_id", "'xa' AS lang", "'web' AS source", "1 AS quality"
    )
    df = df.withColumns(
        {"text": lit(b"ab \xff\xfe c\xc3 d").cast("string"), "toxic": lit(0)}
    )
    for name in ("documents", "labels"):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    results = run_concurrently(
        spark,
        *[
            lambda query=query: query(spark, tmp_path).collect()
            for query in DOCUMENT_QUERIES
        ],
    )
    assert [len(result) for result in results] == [4] * len(DOCUMENT_QUERIES)


@pytest.fixture(scope="module")
def gives_no_rows(request, spark, empty_corpus):
    yield from run_checks_concurrently(
        request, lambda query: assert_rows_equal(query(spark, empty_corpus), [])
    )


@pytest.mark.parametrize(
    "query", [*DOCUMENT_QUERIES, queries.similar_embeddings, corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(gives_no_rows, query):
    gives_no_rows(query=query)
